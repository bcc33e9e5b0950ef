"""Reference SQL of the jobs on how interviewers work."""

from paratime.plans.answers_sql import CURRENT_ANSWERS_SQL, OVERLAPPING_INTERVIEWS_SQL, VALIDATION_ERROR_SPANS_SQL
from paratime.plans.durations_sql import INTERVIEW_DURATIONS_SQL
from paratime.plans.fieldwork_sql import SPEEDING_INTERVIEWS_SQL

COPIED_INTERVIEWS_SQL = f"""
WITH a AS MATERIALIZED (
    SELECT i.responsible, c.interview__id AS id, c.variable, c."row", c.value
    FROM ({CURRENT_ANSWERS_SQL}) c JOIN interviews i USING (interview__id) WHERE c.value IS NOT NULL
),
n AS (SELECT id, count(*) AS answers FROM a GROUP BY id),
p AS (
    SELECT x.responsible, x.id, y.id AS match_id, count(*) AS same
    FROM a x JOIN a y ON x.responsible = y.responsible AND x.variable = y.variable AND x.value = y.value
        AND x."row" IS NOT DISTINCT FROM y."row" AND x.id <> y.id
    GROUP BY ALL
),
s AS (
    SELECT p.*, n.answers, same / greatest(n.answers, m.answers) AS share
    FROM p JOIN n ON n.id = p.id JOIN n m ON m.id = p.match_id
)
SELECT id AS interview__id, responsible, answers, match_id, same, share FROM s
QUALIFY row_number() OVER (PARTITION BY id ORDER BY share DESC, match_id) = 1
"""

INTERVIEWER_SCORECARD_SQL = f"""
WITH overlapping AS (
    SELECT interview_a AS id FROM ({OVERLAPPING_INTERVIEWS_SQL}) UNION SELECT interview_b FROM ({OVERLAPPING_INTERVIEWS_SQL})
),
actions AS (SELECT interview__id AS id, bool_or(action = 3) AS done, bool_or(action = 7) AS back FROM interview_actions GROUP BY id),
errors AS (SELECT interview__id AS id, count(*) AS n, count(*) FILTER (WHERE resolved IS NULL) AS open
           FROM ({VALIDATION_ERROR_SPANS_SQL}) GROUP BY id)
SELECT i.responsible, count(*) AS interviews, median(d.minutes) AS med_minutes, count(q.interview__id) AS speeding,
       count(*) FILTER (WHERE a.done) AS completed, count(*) FILTER (WHERE a.done AND a.back) AS rejected,
       count(o.id) AS overlapping, max(c.share) AS max_share,
       coalesce(sum(e.n), 0)::BIGINT AS errors, coalesce(sum(e.open), 0)::BIGINT AS unresolved
FROM interviews i
LEFT JOIN ({INTERVIEW_DURATIONS_SQL}) d ON d.interview__id = i.interview__id
LEFT JOIN ({SPEEDING_INTERVIEWS_SQL}) q ON q.interview__id = i.interview__id
LEFT JOIN ({COPIED_INTERVIEWS_SQL}) c ON c.interview__id = i.interview__id
LEFT JOIN actions a ON a.id = i.interview__id
LEFT JOIN overlapping o ON o.id = i.interview__id
LEFT JOIN errors e ON e.id = i.interview__id
GROUP BY i.responsible
"""
