"""Reference SQL (DuckDB dialect) for the fact table and the five reports.

Written independently of the Spark jobs, over views named after the tables
(``paradata``, ``questionnaires``, ``report_config``); the test suite runs
both and compares. Exact quantiles use ``quantile_cont``, which interpolates
at position ``(n - 1) * p``.
"""

QUESTIONNAIRE_NODES_SQL = r"""
WITH docs AS (
  SELECT DISTINCT questionnaire_id, questionnaire_version, document FROM questionnaires
), tree AS (
  SELECT d.questionnaire_id, d.questionnaire_version, d.document, t.fullkey, t.value
  FROM docs d, json_tree(d.document) t
  WHERE t.type = 'OBJECT' AND regexp_full_match(t.fullkey, '\$(\.Children\[[0-9]+\])*')
)
SELECT questionnaire_id, questionnaire_version,
       CAST(list_transform(regexp_extract_all(fullkey, '\[([0-9]+)\]', 1), lambda x: CAST(x AS INTEGER)) AS INTEGER[]) AS path,
       CAST(len(regexp_extract_all(fullkey, '\[([0-9]+)\]', 1)) AS INTEGER) AS depth,
       json_extract_string(value, '$."$type"') AS type,
       json_extract_string(value, '$.Title') AS title,
       json_extract_string(value, '$.VariableName') AS variable,
       CASE WHEN fullkey = '$' THEN NULL
            ELSE json_extract_string(document, regexp_extract(fullkey, '^\$\.Children\[[0-9]+\]') || '.Title')
       END AS section
FROM tree
"""

SECTION_MAP_SQL = f"""
SELECT DISTINCT questionnaire_version, variable, section
FROM ({QUESTIONNAIRE_NODES_SQL}) n
WHERE type LIKE '%Question' AND variable IS NOT NULL AND variable <> ''
"""

RAW_EVENT_UNION_SQL = """
SELECT * FROM paradata WHERE export_file LIKE '%paradata.tab'
"""

PARSED_EVENTS_SQL = f"""
SELECT r.*,
  NULLIF(string_split(parameters, '||')[1], '') AS variable,
  CASE WHEN len(string_split(parameters, '||')) >= 3
       THEN NULLIF(array_to_string(string_split(parameters, '||')[2:len(string_split(parameters, '||')) - 1], '||'), '')
  END AS value,
  CASE WHEN len(string_split(parameters, '||')) >= 2
       THEN NULLIF(string_split(parameters, '||')[-1], '')
  END AS "row"
FROM ({RAW_EVENT_UNION_SQL}) r
"""

ACTIVE_EVENT_GAPS_SQL = f"""
WITH classed AS (
  SELECT p.*,
    CASE WHEN event IN ('AnswerSet', 'AnswerRemoved', 'CommentSet') THEN 'active'
         WHEN event IN ('InterviewCreated', 'Resumed', 'Restarted') THEN 'start'
         WHEN event IN ('Paused', 'Completed') THEN 'stop' END AS cls
  FROM ({PARSED_EVENTS_SQL}) p
), lagged AS (
  SELECT c.*,
    lag(timestamp_utc) OVER w AS prev_ts,
    lag(cls) OVER w AS prev_cls
  FROM classed c
  WHERE cls IS NOT NULL
  WINDOW w AS (PARTITION BY interview__id ORDER BY "order", timestamp_utc, event, parameters NULLS FIRST)
)
SELECT interview__id, "order", event, responsible, timestamp_utc, parameters, export_file,
       variable, value, "row",
       CASE WHEN prev_ts IS NOT NULL AND prev_cls <> 'stop'
            THEN date_diff('microsecond', prev_ts, timestamp_utc) END AS elapsed_us,
       CASE WHEN prev_ts IS NOT NULL AND prev_cls <> 'stop'
            THEN date_diff('microsecond', prev_ts, timestamp_utc) / 60000000.0 END AS elapsed_min
FROM lagged
WHERE cls = 'active'
"""

TRIM_CUTOFF_SQL = f"""
SELECT count(elapsed_min) AS n, quantile_cont(elapsed_min, 0.99) AS cutoff
FROM ({ACTIVE_EVENT_GAPS_SQL}) g
WHERE elapsed_min IS NOT NULL AND NOT isnan(elapsed_min)
"""

TRIMMED_GAPS_SQL = f"""
SELECT g.* FROM ({ACTIVE_EVENT_GAPS_SQL}) g, ({TRIM_CUTOFF_SQL}) c
WHERE g.elapsed_min > 0 AND g.elapsed_min < c.cutoff
"""

# Internal fact: trimmed gaps with version and section (one section per version and variable).
ENRICHED_FACT_SQL = f"""
SELECT t.*, TRY_CAST(NULLIF(regexp_extract(t.export_file, '/v([0-9]+)', 1), '') AS INTEGER) AS questionnaire_version,
       m.section
FROM ({TRIMMED_GAPS_SQL}) t
LEFT JOIN (
  SELECT questionnaire_version, variable, min(section) AS section
  FROM ({SECTION_MAP_SQL}) s GROUP BY ALL
) m
ON m.questionnaire_version = TRY_CAST(NULLIF(regexp_extract(t.export_file, '/v([0-9]+)', 1), '') AS INTEGER)
   AND m.variable = t.variable
"""

ENRICHED_EVENTS_SQL = f"""
SELECT interview__id, "order", event, variable, value, "row", timestamp_utc, elapsed_min, section
FROM ({ENRICHED_FACT_SQL}) e
"""


def _rank_sql(report: str, label: str) -> str:
    """Rank of ``label`` for ``report``: first matching order rule, else default."""
    return f"""COALESCE(
      (SELECT rank FROM report_config r
       WHERE r.report = '{report}' AND r.kind = 'order' AND r.pattern IS NOT NULL
         AND CASE WHEN r.is_regex THEN regexp_matches({label}, r.pattern) ELSE {label} = r.pattern END
       ORDER BY r.rule_id LIMIT 1),
      (SELECT rank FROM report_config r WHERE r.report = '{report}' AND r.kind = 'default_rank'
       ORDER BY r.rule_id LIMIT 1))"""


def _keep_sql(report: str, label: str) -> str:
    return f"""EXISTS (SELECT 1 FROM report_config r WHERE r.report = '{report}' AND r.kind = 'keep'
        AND r.pattern IS NOT NULL
        AND CASE WHEN r.is_regex THEN regexp_matches({label}, r.pattern) ELSE {label} = r.pattern END)"""


def _collapse_sql(report: str, label: str) -> str:
    return f"""COALESCE(
      (SELECT r.label FROM report_config r
       WHERE r.report = '{report}' AND r.kind = 'collapse' AND r.pattern IS NOT NULL
         AND CASE WHEN r.is_regex THEN regexp_matches({label}, r.pattern) ELSE {label} = r.pattern END
       ORDER BY r.rule_id LIMIT 1), {label})"""


_STATS = """median(minutes) AS med, stddev_samp(minutes) AS sd, min(minutes) AS min,
            max(minutes) AS max, count(*) AS n_obs"""

MODULE_DURATIONS_SQL = f"""
WITH totals AS (
  SELECT interview__id, section, sum(elapsed_us) / 60000000.0 AS minutes
  FROM ({ENRICHED_FACT_SQL}) e WHERE section IS NOT NULL GROUP BY ALL
), stats AS (
  SELECT section, {_STATS} FROM totals GROUP BY section
)
SELECT s.*, CAST({_rank_sql('module', 's.section')} AS INTEGER) AS rank
FROM stats s
WHERE NOT EXISTS (SELECT 1 FROM report_config r WHERE r.report = 'module' AND r.kind = 'exclude'
                  AND r.pattern IS NOT NULL
                  AND CASE WHEN r.is_regex THEN regexp_matches(s.section, r.pattern) ELSE s.section = r.pattern END)
ORDER BY rank NULLS LAST, section
"""


def _collapsed_sql(report: str) -> str:
    return f"""
WITH kept AS (
  SELECT e.*, {_collapse_sql(report, 'e.section')} AS new_section
  FROM ({ENRICHED_FACT_SQL}) e
  WHERE e.section IS NOT NULL AND {_keep_sql(report, 'e.section')}
), totals AS (
  SELECT interview__id, new_section AS section, sum(elapsed_us) / 60000000.0 AS minutes
  FROM kept GROUP BY ALL
), stats AS (
  SELECT section, {_STATS} FROM totals GROUP BY section
)
SELECT s.*, CAST({_rank_sql(report, 's.section')} AS INTEGER) AS rank
FROM stats s ORDER BY rank NULLS LAST, section
"""


HOUSEHOLD_MODULE_DURATIONS_SQL = _collapsed_sql("household")
INDIVIDUAL_MODULE_DURATIONS_SQL = _collapsed_sql("individual")

PER_PERSON_MODULE_DURATIONS_SQL = f"""
WITH kept AS (
  SELECT e.*, {_collapse_sql('per_person', 'e.section')} AS new_section,
    CASE WHEN contains(e."row", ',')
         THEN CASE WHEN regexp_matches(e."row", '[0-9]+,') THEN regexp_extract(e."row", '([0-9]+),', 1) END
         ELSE e."row" END AS person_id
  FROM ({ENRICHED_FACT_SQL}) e
  WHERE e.section IS NOT NULL AND {_keep_sql('per_person', 'e.section')}
), totals AS (
  SELECT interview__id, new_section AS section,
         (sum(elapsed_us) / 60000000.0)
           / (count(DISTINCT person_id) + max(CASE WHEN person_id IS NULL THEN 1 ELSE 0 END)) AS minutes
  FROM kept GROUP BY ALL
), stats AS (
  SELECT section, {_STATS} FROM totals GROUP BY section
)
SELECT s.*, CAST({_rank_sql('per_person', 's.section')} AS INTEGER) AS rank
FROM stats s ORDER BY rank NULLS LAST, section
"""

QUESTION_SET_DURATIONS_SQL = f"""
WITH kept AS (
  SELECT e.*, COALESCE(
      (SELECT r.label FROM report_config r
       WHERE r.report = 'question_set' AND r.kind = 'split' AND r.pattern IS NOT NULL
         AND CASE WHEN r.is_regex THEN regexp_matches(e.section, r.pattern) ELSE e.section = r.pattern END
         AND e.variable IS NOT NULL AND list_contains(r.variables, e.variable)
       ORDER BY r.rule_id LIMIT 1), 'Core') AS part
  FROM ({ENRICHED_FACT_SQL}) e
  WHERE e.section IS NOT NULL AND {_keep_sql('question_set', 'e.section')}
), totals AS (
  SELECT interview__id, section, part, sum(elapsed_us) / 60000000.0 AS minutes
  FROM kept GROUP BY ALL
), stats AS (
  SELECT section AS orig, part, median(minutes) AS med, stddev_samp(minutes) AS sd,
         min(minutes) AS min, max(minutes) AS max
  FROM totals GROUP BY ALL
)
SELECT
  (SELECT r.label FROM report_config r
   WHERE r.report = 'question_set' AND r.kind = 'group' AND r.pattern IS NOT NULL
     AND CASE WHEN r.is_regex THEN regexp_matches(s.orig, r.pattern) ELSE s.orig = r.pattern END
   ORDER BY r.rule_id LIMIT 1) AS section_group,
  s.part AS section, s.med, s.sd, s.min, s.max,
  CAST({_rank_sql('question_set', "s.orig || ' / ' || s.part")} AS INTEGER) AS rank
FROM stats s
ORDER BY rank NULLS LAST, section_group, section
"""
