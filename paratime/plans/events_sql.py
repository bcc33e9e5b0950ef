"""Reference SQL (DuckDB dialect) for the event-log jobs, used by the tests."""

from paratime.plans.reports_sql import (
    ACTIVE_EVENT_GAPS_SQL,
    ENRICHED_FACT_SQL,
    PARSED_EVENTS_SQL,
    RAW_EVENT_UNION_SQL,
    TRIM_CUTOFF_SQL,
    TRIMMED_GAPS_SQL,
)

EVENT_FILE_INVENTORY_SQL = """
SELECT export_file, count(*) AS rows, export_file LIKE '%paradata.tab' AS taken,
       TRY_CAST(NULLIF(regexp_extract(export_file, '/v([0-9]+)', 1), '') AS INTEGER) AS version,
       NULLIF(regexp_extract(export_file, '/v[0-9]+/([^/]+)/', 1), '') AS region
FROM paradata GROUP BY export_file
"""

PARSED_EVENTS_COLUMNS_SQL = f"""
SELECT interview__id, "order", event, responsible, role, timestamp_utc, tz_offset, parameters,
       export_file, variable, value, "row"
FROM ({PARSED_EVENTS_SQL}) p
"""

ACTIVE_EVENT_GAPS_COLUMNS_SQL = f"""
SELECT interview__id, "order", event, timestamp_utc, variable, "row", elapsed_us, elapsed_min
FROM ({ACTIVE_EVENT_GAPS_SQL}) g
"""

TRIMMED_GAPS_COLUMNS_SQL = f"""
SELECT interview__id, "order", event, timestamp_utc, variable, "row", elapsed_us, elapsed_min
FROM ({TRIMMED_GAPS_SQL}) g
"""

EVENTS_WITH_SECTIONS_SQL = f"""
SELECT interview__id, "order", variable, "row", elapsed_min, section FROM ({ENRICHED_FACT_SQL}) e
"""

PAYLOAD_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT r.*, len(string_split(parameters, '||')) AS n,
         COALESCE(string_split(parameters, '||')[1] <> '', false) AS first_ok,
         event IN ('AnswerSet', 'CommentSet') AS need3,
         (event = 'AnswerRemoved' OR starts_with(event, 'Question') OR starts_with(event, 'Variable')) AS need2
  FROM ({RAW_EVENT_UNION_SQL}) r
)
SELECT interview__id, "order", event, responsible, role, timestamp_utc, tz_offset, parameters, export_file,
       CASE WHEN parameters IS NULL THEN 'missing' ELSE 'short' END AS reason
FROM t
WHERE (need3 AND NOT COALESCE(n >= 3 AND first_ok, false))
   OR (NOT need3 AND need2 AND NOT COALESCE(n >= 2 AND first_ok, false))
"""

EVENT_DEDUP_SQL = """
SELECT interview__id, "order", c.event, c.responsible, c.role, c.timestamp_utc, c.tz_offset,
       c.parameters, c.export_file
FROM (
  SELECT interview__id, "order",
         arg_min({'event': event, 'responsible': responsible, 'role': role, 'timestamp_utc': timestamp_utc,
                  'tz_offset': tz_offset, 'parameters': parameters, 'export_file': export_file},
                 (export_file LIKE '%.bak', export_file)) AS c
  FROM paradata GROUP BY interview__id, "order"
) d
"""

ROSTER_PERSON_IDS_SQL = f"""
SELECT interview__id, "order", "row",
       CASE WHEN contains("row", ',')
            THEN CASE WHEN regexp_matches("row", '[0-9]+,') THEN regexp_extract("row", '([0-9]+),', 1) END
            ELSE "row" END AS person_id
FROM ({PARSED_EVENTS_SQL}) p
"""

__all__ = [
    "ACTIVE_EVENT_GAPS_COLUMNS_SQL",
    "EVENT_DEDUP_SQL",
    "EVENT_FILE_INVENTORY_SQL",
    "EVENTS_WITH_SECTIONS_SQL",
    "PARSED_EVENTS_COLUMNS_SQL",
    "PAYLOAD_QUARANTINE_SQL",
    "RAW_EVENT_UNION_SQL",
    "ROSTER_PERSON_IDS_SQL",
    "TRIM_CUTOFF_SQL",
    "TRIMMED_GAPS_COLUMNS_SQL",
]
