"""Reference SQL (DuckDB dialect) for the behaviour jobs, used by the tests."""

from paratime.plans.events_sql import EVENT_DEDUP_SQL
from paratime.plans.reports_sql import ACTIVE_EVENT_GAPS_SQL, RAW_EVENT_UNION_SQL

INTERVIEW_SESSIONS_SQL = f"""
WITH d AS ({EVENT_DEDUP_SQL}),
l AS (
  SELECT interview__id, "order", timestamp_utc,
         lag(timestamp_utc) OVER (PARTITION BY interview__id ORDER BY "order", timestamp_utc) AS prev
  FROM d
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, timestamp_utc) > 1800000000
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY interview__id ORDER BY "order", timestamp_utc
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM l
)
SELECT interview__id, CAST(session AS INTEGER) AS session, min(timestamp_utc) AS start_utc,
       max(timestamp_utc) AS end_utc, count(*) AS events
FROM s GROUP BY ALL
"""

PAUSE_STATISTICS_SQL = f"""
WITH d AS ({EVENT_DEDUP_SQL}),
l AS (
  SELECT interview__id, event, timestamp_utc,
         lag(event) OVER w AS prev_event, lag(timestamp_utc) OVER w AS prev_ts
  FROM d WINDOW w AS (PARTITION BY interview__id ORDER BY "order", timestamp_utc)
)
SELECT interview__id, count(*) FILTER (WHERE event = 'Paused') AS pauses,
       COALESCE(sum(date_diff('microsecond', prev_ts, timestamp_utc))
                FILTER (WHERE event = 'Resumed' AND prev_event = 'Paused'), 0) / 60000000.0 AS paused_minutes
FROM l GROUP BY interview__id
"""

CLOCK_ANOMALIES_SQL = f"""
WITH d AS ({EVENT_DEDUP_SQL}),
l AS (
  SELECT interview__id, "order", timestamp_utc,
         max(timestamp_utc) OVER (PARTITION BY interview__id ORDER BY "order"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM d
)
SELECT interview__id, "order", timestamp_utc, date_diff('microsecond', timestamp_utc, latest) AS behind_us
FROM l WHERE timestamp_utc < latest
"""

_DEDUP_PARSED = f"""
SELECT d.*, NULLIF(string_split(parameters, '||')[1], '') AS variable,
  CASE WHEN len(string_split(parameters, '||')) >= 3
       THEN NULLIF(array_to_string(string_split(parameters, '||')[2:len(string_split(parameters, '||')) - 1], '||'), '')
  END AS value,
  CASE WHEN len(string_split(parameters, '||')) >= 2 THEN NULLIF(string_split(parameters, '||')[-1], '') END AS "row"
FROM ({EVENT_DEDUP_SQL}) d
"""

ANSWER_CHANGE_RATES_SQL = f"""
WITH p AS ({_DEDUP_PARSED}),
c AS (
  SELECT variable, count(*) FILTER (WHERE event = 'AnswerSet') AS answers,
         count(*) FILTER (WHERE event = 'AnswerRemoved') AS removals,
         count(*) FILTER (WHERE event = 'CommentSet') AS comments
  FROM p WHERE variable IS NOT NULL GROUP BY variable
), ch AS (
  SELECT variable, count(DISTINCT interview__id) AS changed FROM (
    SELECT interview__id, variable, "row" FROM p
    WHERE event = 'AnswerSet' AND variable IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
  ) x GROUP BY variable
)
SELECT c.variable, answers, removals, comments, COALESCE(changed, 0) AS changed
FROM c LEFT JOIN ch ON ch.variable = c.variable
WHERE answers + removals + comments > 0
"""

ANSWER_VALUE_PROFILE_SQL = f"""
WITH p AS ({_DEDUP_PARSED})
SELECT variable, count(*) AS answers, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT value) AS distinct_values, count(*) FILTER (WHERE value = '-999999999') AS special,
       CAST(COALESCE(max(length(value)), 0) AS INTEGER) AS max_length
FROM p WHERE event = 'AnswerSet' AND variable IS NOT NULL GROUP BY variable
"""

REWORK_AFTER_REJECTION_SQL = f"""
WITH r AS ({RAW_EVENT_UNION_SQL}),
rej AS (SELECT interview__id, min("order") AS rej FROM r WHERE event = 'RejectedBySupervisor' GROUP BY ALL),
rs AS (
  SELECT rej.interview__id,
         (SELECT min(x."order") FROM r x WHERE x.interview__id = rej.interview__id
            AND x.event = 'Restarted' AND x."order" > rej.rej) AS restart
  FROM rej
), g AS ({ACTIVE_EVENT_GAPS_SQL})
SELECT rs.interview__id,
       (SELECT count(*) FROM g WHERE g.interview__id = rs.interview__id AND g."order" > rs.restart) AS rework_events,
       COALESCE((SELECT sum(g.elapsed_us) FROM g WHERE g.interview__id = rs.interview__id
                 AND g."order" > rs.restart AND g.elapsed_min > 0), 0) / 60000000.0 AS rework_minutes
FROM rs
"""
