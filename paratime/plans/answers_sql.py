"""Reference SQL of the jobs over answers, supervision, deliveries and scenarios."""

from paratime.plans.events_sql import EVENT_DEDUP_SQL
from paratime.plans.reports_sql import ENRICHED_EVENTS_SQL
from paratime.plans.rules_sql import DURATION_RUN_SQL

CURRENT_ANSWERS_SQL = f"""
WITH d AS ({EVENT_DEDUP_SQL}),
p AS (SELECT *, string_split(parameters, '||') AS parts FROM d WHERE event IN ('AnswerSet', 'AnswerRemoved')),
r AS (
    SELECT interview__id, event, "order", timestamp_utc, parts[1] AS variable, nullif(parts[-1], '') AS "row",
           nullif(array_to_string(parts[2:-2], '||'), '') AS value,
           row_number() OVER (PARTITION BY interview__id, parts[1], parts[-1] ORDER BY "order" DESC) AS n
    FROM p WHERE parts[1] <> '' AND len(parts) >= CASE event WHEN 'AnswerSet' THEN 3 ELSE 2 END
)
SELECT interview__id, variable, "row", value, "order", timestamp_utc AS answered_utc
FROM r WHERE n = 1 AND event = 'AnswerSet'
"""

VALIDATION_ERROR_SPANS_SQL = f"""
WITH d AS ({EVENT_DEDUP_SQL}),
p AS (SELECT *, string_split(parameters, '||') AS parts FROM d
      WHERE event IN ('QuestionDeclaredInvalid', 'QuestionDeclaredValid')),
c AS (SELECT interview__id, parts[1] AS variable, parts[-1] AS "row", "order", timestamp_utc AS t,
             event = 'QuestionDeclaredInvalid' AS invalid
      FROM p WHERE len(parts) >= 2 AND parts[1] <> ''),
s AS (SELECT *, lag(invalid, 1, false) OVER (PARTITION BY interview__id, variable, "row" ORDER BY "order") AS before FROM c)
SELECT s.variable, s.interview__id, s."order", s.t, arg_min(v.t, v."order") AS resolved
FROM s LEFT JOIN c v ON v.interview__id = s.interview__id AND v.variable = s.variable AND v."row" = s."row"
    AND NOT v.invalid AND v."order" > s."order"
WHERE s.invalid AND NOT s.before
GROUP BY s.variable, s.interview__id, s."row", s."order", s.t
"""

VALIDATION_ERRORS_SQL = f"""
SELECT variable, count(*) AS errors, count(DISTINCT interview__id) AS interviews,
       count(*) FILTER (WHERE resolved IS NULL) AS unresolved,
       median((epoch_us(resolved) - epoch_us(t)) / 6e7) AS med_minutes
FROM ({VALIDATION_ERROR_SPANS_SQL}) e GROUP BY variable
"""

DAILY_INTERVIEW_BACKLOG_SQL = """
WITH a AS (SELECT DISTINCT interview__id, date::DATE AS d, time, action, responsible__role AS r FROM interview_actions),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM a),
l AS (
    SELECT day, d, action, r, row_number() OVER (
        PARTITION BY day, interview__id ORDER BY d DESC, time DESC, action DESC, r DESC NULLS LAST) AS n
    FROM days JOIN a ON d <= day
)
SELECT day, r AS holder_role, count(*) AS interviews, max(day - d)::INT AS oldest_days
FROM l WHERE n = 1 AND action NOT IN (6, 9) GROUP BY day, r
"""

OVERLAPPING_INTERVIEWS_SQL = """
WITH e AS (SELECT DISTINCT responsible, interview__id, timestamp_utc AS t FROM paradata
           WHERE export_file LIKE '%paradata.tab' AND role = 1 AND responsible IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY responsible, interview__id ORDER BY t)
                          <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS b FROM e),
n AS (SELECT *, sum(b) OVER (PARTITION BY responsible, interview__id ORDER BY t) AS session FROM g),
s AS (SELECT responsible, interview__id, min(t) AS a, max(t) AS z FROM n GROUP BY responsible, interview__id, session)
SELECT p.responsible, p.interview__id AS interview_a, q.interview__id AS interview_b,
       sum(epoch_us(least(p.z, q.z)) - epoch_us(greatest(p.a, q.a))) / 6e7 AS overlap_minutes,
       min(greatest(p.a, q.a)) AS first_utc
FROM s p JOIN s q ON p.responsible = q.responsible AND p.interview__id < q.interview__id
    AND least(p.z, q.z) > greatest(p.a, q.a)
GROUP BY p.responsible, p.interview__id, q.interview__id
"""

RAW_EXPORT_LOAD_SQL = r"""
WITH l AS (SELECT *, string_split(line, chr(9)) AS p FROM export_lines WHERE export_file LIKE '%paradata.tab'),
h AS (SELECT export_file, p AS names FROM l WHERE line_no = 1),
f AS (
    SELECT line_id, l.export_file,
           nullif(p[list_position(names, 'interview__id')], '') AS interview__id,
           nullif(p[list_position(names, 'order')], '') AS o,
           nullif(p[list_position(names, 'event')], '') AS event,
           nullif(p[list_position(names, 'responsible')], '') AS responsible,
           nullif(p[list_position(names, 'role')], '') AS r,
           nullif(p[list_position(names, 'timestamp_utc')], '') AS t,
           nullif(p[list_position(names, 'tz_offset')], '') AS tz_offset,
           nullif(p[list_position(names, 'parameters')], '') AS parameters
    FROM l JOIN h USING (export_file) WHERE line_no > 1 AND len(p) = len(names)
)
SELECT line_id, interview__id, try_cast(o AS BIGINT) AS "order", event, responsible, try_cast(r AS INT) AS role,
       try_cast(t AS TIMESTAMP) AS timestamp_utc, tz_offset, parameters, export_file
FROM f
WHERE interview__id IS NOT NULL AND event IS NOT NULL
  AND regexp_full_match(o, '[0-9]+') AND regexp_full_match(r, '[0-9]+')
  AND regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?') AND try_cast(t AS TIMESTAMP) IS NOT NULL
"""

RAW_EXPORT_REPORTS_SQL = f"WITH paradata AS ({RAW_EXPORT_LOAD_SQL}) SELECT * FROM ({DURATION_RUN_SQL})"

SHORTENED_INTERVIEW_LENGTHS_SQL = f"""
WITH e AS ({ENRICHED_EVENTS_SQL}),
c AS (SELECT pattern, variables FROM report_config WHERE report = 'question_set' AND kind = 'split' AND pattern IS NOT NULL),
r AS (SELECT DISTINCT pattern, unnest(variables) AS v FROM c),
drops AS (SELECT DISTINCT pattern AS dropped FROM c UNION ALL SELECT '(all)'),
x AS (SELECT e.interview__id, e.elapsed_min AS m, e.section, r.v IS NOT NULL AS more
      FROM e LEFT JOIN r ON r.pattern = e.section AND r.v = e.variable),
t AS (
    SELECT dropped, interview__id, sum(m) AS whole,
           sum(CASE WHEN more AND dropped IN ('(all)', section) THEN m ELSE 0 END) AS saved
    FROM x, drops GROUP BY dropped, interview__id
)
SELECT dropped, count(*) AS interviews, median(whole) AS med_full, median(whole - saved) AS med_short, sum(saved) AS saved_minutes
FROM t GROUP BY dropped
"""
