"""Reference SQL (DuckDB dialect) for rule-driven jobs and whole runs, used by the tests."""

from paratime.plans.reports_sql import (
    ACTIVE_EVENT_GAPS_SQL,
    ENRICHED_FACT_SQL,
    HOUSEHOLD_MODULE_DURATIONS_SQL,
    INDIVIDUAL_MODULE_DURATIONS_SQL,
    MODULE_DURATIONS_SQL,
    PER_PERSON_MODULE_DURATIONS_SQL,
    QUESTION_SET_DURATIONS_SQL,
    SECTION_MAP_SQL,
    _collapse_sql,
    _keep_sql,
)

COLLAPSED_SECTIONS_SQL = f"""
SELECT rep.report, e.interview__id, e."order", e.section,
       COALESCE(
         (SELECT r.label FROM report_config r
          WHERE r.report = rep.report AND r.kind = 'collapse' AND r.pattern IS NOT NULL
            AND CASE WHEN r.is_regex THEN regexp_matches(e.section, r.pattern) ELSE e.section = r.pattern END
          ORDER BY r.rule_id LIMIT 1), e.section) AS section_new
FROM ({ENRICHED_FACT_SQL}) e,
     (SELECT DISTINCT report FROM report_config WHERE kind = 'collapse') rep
"""

QUESTION_SET_LABELS_SQL = f"""
SELECT e.interview__id, e."order", e.section, e.variable,
  COALESCE(
    (SELECT r.label FROM report_config r
     WHERE r.report = 'question_set' AND r.kind = 'split' AND r.pattern IS NOT NULL
       AND CASE WHEN r.is_regex THEN regexp_matches(e.section, r.pattern) ELSE e.section = r.pattern END
       AND e.variable IS NOT NULL AND list_contains(r.variables, e.variable)
     ORDER BY r.rule_id LIMIT 1), 'Core') AS part
FROM ({ENRICHED_FACT_SQL}) e
WHERE e.section IS NOT NULL AND {_keep_sql('question_set', 'e.section')}
"""

PER_PERSON_SECTION_TOTALS_SQL = f"""
WITH kept AS (
  SELECT e.*, {_collapse_sql('per_person', 'e.section')} AS new_section,
    CASE WHEN contains(e."row", ',')
         THEN CASE WHEN regexp_matches(e."row", '[0-9]+,') THEN regexp_extract(e."row", '([0-9]+),', 1) END
         ELSE e."row" END AS person_id
  FROM ({ENRICHED_FACT_SQL}) e
  WHERE e.section IS NOT NULL AND {_keep_sql('per_person', 'e.section')}
)
SELECT interview__id, new_section AS section, sum(elapsed_us) / 60000000.0 AS minutes,
       count(DISTINCT person_id) + max(CASE WHEN person_id IS NULL THEN 1 ELSE 0 END) AS people,
       (sum(elapsed_us) / 60000000.0)
         / (count(DISTINCT person_id) + max(CASE WHEN person_id IS NULL THEN 1 ELSE 0 END)) AS per_person
FROM kept GROUP BY ALL
"""

SECTION_GROUP_LABELS_SQL = f"""
SELECT s.section,
  (SELECT r.label FROM report_config r
   WHERE r.report = 'question_set' AND r.kind = 'group' AND r.pattern IS NOT NULL
     AND CASE WHEN r.is_regex THEN regexp_matches(s.section, r.pattern) ELSE s.section = r.pattern END
   ORDER BY r.rule_id LIMIT 1) AS section_group
FROM (SELECT DISTINCT section FROM ({SECTION_MAP_SQL}) m) s
WHERE s.section IS NOT NULL AND {_keep_sql('question_set', 's.section')}
"""

QUESTIONNAIRE_VERSION_DIFF_SQL = f"""
WITH m AS (
  SELECT questionnaire_version, variable, min(section) AS section FROM ({SECTION_MAP_SQL}) s GROUP BY ALL
), v AS (SELECT DISTINCT questionnaire_version FROM m),
pairs AS (
  SELECT COALESCE(a.questionnaire_version, b.questionnaire_version + 1) AS questionnaire_version,
         COALESCE(a.variable, b.variable) AS variable,
         b.section AS section_before, a.section AS section_after
  FROM m a FULL JOIN m b
    ON a.questionnaire_version = b.questionnaire_version + 1 AND a.variable = b.variable
)
SELECT questionnaire_version, variable,
       CASE WHEN section_before IS NULL THEN 'added' WHEN section_after IS NULL THEN 'dropped'
            ELSE 'moved' END AS change,
       section_before, section_after
FROM pairs
WHERE questionnaire_version IN (SELECT questionnaire_version FROM v)
  AND questionnaire_version > (SELECT min(questionnaire_version) FROM v)
  AND (section_before IS NULL OR section_after IS NULL OR section_before <> section_after)
"""

HOURLY_ACTIVE_EVENTS_SQL = f"""
SELECT date_trunc('hour', timestamp_utc) AS window_start, count(*) AS events,
       count(DISTINCT interview__id) AS interviews,
       COALESCE(sum(elapsed_min) FILTER (WHERE elapsed_min > 0 AND elapsed_min < 60), 0) AS minutes
FROM ({ACTIVE_EVENT_GAPS_SQL}) g GROUP BY ALL
"""

DURATION_RUN_SQL = f"""
SELECT 'module' AS report, CAST(NULL AS VARCHAR) AS section_group, section, med, sd, min, max, n_obs, rank
FROM ({MODULE_DURATIONS_SQL}) a
UNION ALL
SELECT 'household', NULL, section, med, sd, min, max, n_obs, rank FROM ({HOUSEHOLD_MODULE_DURATIONS_SQL}) b
UNION ALL
SELECT 'individual', NULL, section, med, sd, min, max, n_obs, rank FROM ({INDIVIDUAL_MODULE_DURATIONS_SQL}) c
UNION ALL
SELECT 'per_person', NULL, section, med, sd, min, max, n_obs, rank FROM ({PER_PERSON_MODULE_DURATIONS_SQL}) d
UNION ALL
SELECT 'question_set', section_group, section, med, sd, min, max, CAST(NULL AS BIGINT), rank
FROM ({QUESTION_SET_DURATIONS_SQL}) e
"""

DURATION_REPORT_SQL = f"""
SELECT report,
       CAST(row_number() OVER (PARTITION BY report ORDER BY rank NULLS LAST, section_group NULLS FIRST, section) AS INTEGER)
         AS position,
       section_group, section,
       CASE WHEN med IS NULL THEN NULL ELSE format('{{:,.2f}}', round(med, 2)) END AS med,
       CASE WHEN sd IS NULL THEN NULL ELSE format('{{:,.2f}}', round(sd, 2)) END AS sd,
       CASE WHEN min IS NULL THEN NULL ELSE format('{{:,.2f}}', round(min, 2)) END AS min,
       CASE WHEN max IS NULL THEN NULL ELSE format('{{:,.2f}}', round(max, 2)) END AS max,
       n_obs
FROM ({DURATION_RUN_SQL}) r
"""
