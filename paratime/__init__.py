"""paratime: interview timing analytics on Spark.

Reads interview event logs (paradata) and questionnaire documents, times the
gaps between active events, trims outliers, attaches each event to its
questionnaire section and reports duration statistics per section, household
module, person-level module, person and question set. Around those reports
it monitors fieldwork (status, supervision, coverage, working sessions) and
screens interviews and interviewers (bootstrap intervals for medians, timing
anomaly scores, an interview length model, interviewer timing clusters).

Every step is a DataFrame transformation; report rules (section order,
keep/collapse/split/group lists) come from a configuration table.
"""

__version__ = "0.1.0"
