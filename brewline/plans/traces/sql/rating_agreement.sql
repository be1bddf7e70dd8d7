WITH ballots AS (
    SELECT name, trace_id, reviewer, list(DISTINCT value) AS answers
    FROM trace_assessments
    WHERE reviewer IS NOT NULL AND (name = 'answer_quality' AND value IN ('Poor', 'Fair', 'Good', 'Excellent')
                                    OR name = 'grounded_in_data' AND value IN ('Yes', 'No'))
    GROUP BY name, trace_id, reviewer
    QUALIFY count(*) OVER (PARTITION BY name, trace_id) > 1
), pairs AS (
    SELECT a.name, a.trace_id, a.reviewer, a.trace_id = b.trace_id AS same_trace,
           len(list_intersect(a.answers, b.answers)) / (len(a.answers) * len(b.answers)) AS alike
    FROM ballots a JOIN ballots b ON a.name = b.name AND (a.trace_id, a.reviewer) <> (b.trace_id, b.reviewer)
), shares AS (
    SELECT name, avg(alike) FILTER (same_trace) AS within_trace, avg(alike) AS overall
    FROM pairs GROUP BY name, trace_id, reviewer
)
SELECT name, count(*) AS compared_votes, avg(within_trace) AS agreement,
       1 - (1 - avg(within_trace)) / nullif(1 - avg(overall), 0) AS alpha
FROM shares
GROUP BY name
