"""Reference SQL (DuckDB dialect) for the fieldwork jobs, used by the tests."""

from paratime.plans.durations_sql import INTERVIEW_DURATIONS_SQL, INTERVIEW_SECTION_TOTALS_SQL
from paratime.plans.events_sql import EVENT_DEDUP_SQL

ACTIONS_SQL = """
SELECT DISTINCT a.*,
       CAST(strptime(a.date || ' ' || a.time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) - INTERVAL 3 HOUR AS action_utc
FROM interview_actions a
"""

INTERVIEW_STATUS_UPSERT_SQL = f"""
SELECT interview__id,
       arg_max(action, (action_utc, action)) AS last_action,
       max(action_utc) AS last_time_utc,
       count(*) AS actions,
       bool_or(COALESCE(action = 9, false)) AS deleted
FROM ({ACTIONS_SQL}) a GROUP BY interview__id
"""

INTERVIEW_LIFECYCLE_SQL = f"""
SELECT interview__id,
       min(action_utc) FILTER (WHERE action = 2) AS first_answer_utc,
       min(action_utc) FILTER (WHERE action = 3) AS first_completed_utc,
       max(action_utc) FILTER (WHERE action = 3) AS last_completed_utc,
       min(action_utc) FILTER (WHERE action = 5) AS sv_approved_utc,
       min(action_utc) FILTER (WHERE action = 6) AS hq_approved_utc,
       count(*) FILTER (WHERE action = 7) AS rejections,
       bool_or(COALESCE(action = 9, false)) AS deleted
FROM ({ACTIONS_SQL}) a GROUP BY interview__id
"""

REVIEW_TURNAROUND_SQL = f"""
WITH a AS ({ACTIONS_SQL}),
ap AS (
  SELECT ap.originator, ap.action_utc,
         (SELECT max(c.action_utc) FROM a c
          WHERE c.interview__id = ap.interview__id AND c.action = 3 AND c.action_utc <= ap.action_utc) AS done
  FROM a ap WHERE ap.action = 5
)
SELECT originator, count(*) AS approvals,
       median(date_diff('microsecond', done, action_utc) / 3600000000.0) AS med_hours,
       max(date_diff('microsecond', done, action_utc) / 3600000000.0) AS max_hours
FROM ap WHERE done IS NOT NULL GROUP BY originator
"""

REJECTION_RATES_SQL = """
WITH f AS (
  SELECT interview__id, bool_or(action = 3) AS c, bool_or(action = 7) AS r
  FROM interview_actions GROUP BY interview__id
)
SELECT i.responsible, count(DISTINCT i.interview__id) AS completed,
       count(DISTINCT i.interview__id) FILTER (WHERE f.r) AS rejected,
       count(DISTINCT i.interview__id) FILTER (WHERE f.r) / count(DISTINCT i.interview__id) AS rate
FROM interviews i JOIN f ON f.interview__id = i.interview__id
WHERE f.c GROUP BY i.responsible
"""

INTERVIEW_RECONCILIATION_SQL = """
WITH ids AS (
  SELECT interview__id FROM interviews UNION SELECT interview__id FROM interview_actions
  UNION SELECT interview__id FROM paradata
)
SELECT ids.interview__id,
  EXISTS (SELECT 1 FROM interviews i WHERE i.interview__id = ids.interview__id) AS in_interviews,
  EXISTS (SELECT 1 FROM interview_actions a WHERE a.interview__id = ids.interview__id) AS in_actions,
  EXISTS (SELECT 1 FROM paradata p WHERE p.interview__id = ids.interview__id) AS in_paradata,
  (SELECT count(*) FROM paradata p WHERE p.interview__id = ids.interview__id
     AND p.export_file LIKE '%paradata.tab') AS events
FROM ids
"""

ORPHAN_EVENTS_SQL = """
SELECT interview__id, count(*) AS events, min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc
FROM paradata WHERE export_file LIKE '%paradata.tab'
  AND interview__id NOT IN (SELECT interview__id FROM interviews WHERE interview__id IS NOT NULL)
GROUP BY interview__id
"""

HOUSEHOLD_SIZE_DURATIONS_SQL = f"""
SELECT i.household_size, count(*) AS interviews, median(d.minutes) AS med,
       median(d.minutes) / i.household_size AS per_member
FROM ({INTERVIEW_DURATIONS_SQL}) d JOIN interviews i ON i.interview__id = d.interview__id
WHERE i.household_size IS NOT NULL GROUP BY i.household_size
"""

MODE_MODULE_DURATIONS_SQL = f"""
SELECT i.mode, t.section, median(t.minutes) AS med, stddev_samp(t.minutes) AS sd, count(*) AS n_obs
FROM ({INTERVIEW_SECTION_TOTALS_SQL}) t JOIN interviews i ON i.interview__id = t.interview__id
GROUP BY ALL
"""

INTERVIEWER_MODULE_DURATIONS_SQL = f"""
SELECT i.responsible, t.section, median(t.minutes) AS med, min(t.minutes) AS min, max(t.minutes) AS max,
       count(*) AS n_obs
FROM ({INTERVIEW_SECTION_TOTALS_SQL}) t JOIN interviews i ON i.interview__id = t.interview__id
GROUP BY ALL
"""

REGION_MODULE_DURATIONS_SQL = f"""
SELECT lower(regexp_replace(i.region, '^\\s+|\\s+$', '', 'g')) AS region, t.section,
       median(t.minutes) AS med, stddev_samp(t.minutes) AS sd, count(*) AS n_obs
FROM ({INTERVIEW_SECTION_TOTALS_SQL}) t JOIN interviews i ON i.interview__id = t.interview__id
GROUP BY ALL
"""

STATUS_EVENT_CONSISTENCY_SQL = """
WITH c AS (
  SELECT DISTINCT interview__id FROM paradata
  WHERE event = 'Completed' AND export_file LIKE '%paradata.tab'
)
SELECT i.interview__id, i.status, c.interview__id IS NOT NULL AS has_completed
FROM interviews i LEFT JOIN c ON c.interview__id = i.interview__id
WHERE (i.status IN ('Completed', 'ApprovedBySupervisor', 'ApprovedByHeadquarters') AND c.interview__id IS NULL)
   OR (i.status = 'InterviewerAssigned' AND c.interview__id IS NOT NULL)
"""

SUPERVISOR_TEAM_SUMMARY_SQL = f"""
WITH f AS (
  SELECT interview__id, bool_or(action = 3) AS c, bool_or(action = 7) AS r
  FROM interview_actions GROUP BY interview__id
)
SELECT i.supervisor, count(*) AS interviews,
       count(*) FILTER (WHERE COALESCE(f.c, false)) AS completed,
       count(*) FILTER (WHERE COALESCE(f.r, false)) AS rejected,
       median(d.minutes) AS med_minutes
FROM interviews i LEFT JOIN f ON f.interview__id = i.interview__id
LEFT JOIN ({INTERVIEW_DURATIONS_SQL}) d ON d.interview__id = i.interview__id
GROUP BY i.supervisor
"""

SPEEDING_INTERVIEWS_SQL = f"""
WITH v AS (
  SELECT interview__id,
         min(TRY_CAST(NULLIF(regexp_extract(export_file, '/v([0-9]+)', 1), '') AS INTEGER)) AS questionnaire_version
  FROM paradata GROUP BY interview__id
), d AS (
  SELECT d.*, v.questionnaire_version FROM ({INTERVIEW_DURATIONS_SQL}) d
  LEFT JOIN v ON v.interview__id = d.interview__id
), m AS (
  SELECT questionnaire_version, median(minutes) AS version_median FROM d GROUP BY ALL
)
SELECT d.interview__id, d.questionnaire_version, d.minutes, m.version_median
FROM d JOIN m ON m.questionnaire_version IS NOT DISTINCT FROM d.questionnaire_version
WHERE d.minutes < m.version_median / 3.0
"""

INTERVIEWER_DAILY_WORKLOAD_SQL = f"""
SELECT responsible, CAST(timestamp_utc AS DATE) AS day,
       count(DISTINCT interview__id) AS interviews,
       count(*) FILTER (WHERE event = 'AnswerSet') AS answers,
       count(*) AS events
FROM ({EVENT_DEDUP_SQL}) d
WHERE role = 1 AND responsible IS NOT NULL
GROUP BY ALL
"""
