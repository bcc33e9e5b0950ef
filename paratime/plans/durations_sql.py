"""Reference SQL (DuckDB dialect) for the duration jobs, used by the tests."""

from paratime.plans.reports_sql import ENRICHED_FACT_SQL

INTERVIEW_SECTION_TOTALS_SQL = f"""
SELECT interview__id, section, sum(elapsed_us) / 60000000.0 AS minutes, count(*) AS events
FROM ({ENRICHED_FACT_SQL}) e WHERE section IS NOT NULL GROUP BY ALL
"""

SECTION_DURATION_SUMMARY_SQL = f"""
SELECT section, median(minutes) AS med, stddev_samp(minutes) AS sd, min(minutes) AS min,
       max(minutes) AS max, count(*) AS n_obs
FROM ({INTERVIEW_SECTION_TOTALS_SQL}) t GROUP BY section
"""

UNMAPPED_VARIABLES_SQL = f"""
SELECT variable, count(*) AS events, count(DISTINCT interview__id) AS interviews,
       sum(elapsed_us) / 60000000.0 AS minutes
FROM ({ENRICHED_FACT_SQL}) e WHERE section IS NULL AND variable IS NOT NULL GROUP BY variable
"""

INTERVIEW_DURATIONS_SQL = f"""
SELECT interview__id, sum(elapsed_us) / 60000000.0 AS minutes,
       COALESCE(sum(elapsed_us) FILTER (WHERE section IS NOT NULL), 0) / 60000000.0 AS mapped_minutes,
       count(*) AS events, min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc
FROM ({ENRICHED_FACT_SQL}) e GROUP BY interview__id
"""

QUESTION_DURATIONS_SQL = f"""
SELECT section, variable, count(*) AS events, count(DISTINCT interview__id) AS interviews,
       median(elapsed_min) AS med, avg(elapsed_min) AS mean
FROM ({ENRICHED_FACT_SQL}) e WHERE section IS NOT NULL GROUP BY section, variable
"""

SLOWEST_QUESTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY med DESC, section, variable) AS INTEGER) AS position,
       section, variable, med, events
FROM ({QUESTION_DURATIONS_SQL}) q WHERE events >= 30
ORDER BY med DESC, section, variable LIMIT 20
"""

DAILY_INTERVIEW_ACTIVITY_SQL = f"""
SELECT CAST(timestamp_utc AS DATE) AS day, count(DISTINCT interview__id) AS interviews,
       count(*) AS events, sum(elapsed_us) / 60000000.0 AS minutes
FROM ({ENRICHED_FACT_SQL}) e GROUP BY ALL
"""

SECTION_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT interview__id, section,
         lag(section) OVER (PARTITION BY interview__id ORDER BY "order", timestamp_utc, variable, "row") AS prev
  FROM ({ENRICHED_FACT_SQL}) e WHERE section IS NOT NULL
)
SELECT prev AS from_section, section AS to_section, count(*) AS transitions,
       count(DISTINCT interview__id) AS interviews
FROM s WHERE prev IS NOT NULL AND prev <> section GROUP BY ALL
"""

VERSION_MODULE_DURATIONS_SQL = f"""
WITH t AS (
  SELECT interview__id, questionnaire_version, section, sum(elapsed_us) / 60000000.0 AS minutes
  FROM ({ENRICHED_FACT_SQL}) e WHERE section IS NOT NULL GROUP BY ALL
)
SELECT questionnaire_version, section, median(minutes) AS med, stddev_samp(minutes) AS sd,
       count(*) AS n_obs
FROM t GROUP BY ALL
"""
