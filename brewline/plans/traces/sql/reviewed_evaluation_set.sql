WITH roots AS (
    -- include brewline.plans.traces/trace_roots
), votes AS (
    SELECT trace_id,
           CASE WHEN name = 'answer_quality' THEN
               CASE value WHEN 'Poor' THEN 1 WHEN 'Fair' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END
           END AS quality,
           CASE WHEN name = 'grounded_in_data' THEN CASE value WHEN 'Yes' THEN 1 WHEN 'No' THEN -1 END END AS lean
    FROM (SELECT DISTINCT * EXCLUDE (comment) FROM trace_assessments)
)
SELECT trace_id, input AS request, output AS response, count(quality) AS quality_votes,
       avg(quality) AS mean_quality, nullif(sum(lean), 0) > 0 AS grounded
FROM roots JOIN votes USING (trace_id)
WHERE input IS NOT NULL AND output IS NOT NULL
GROUP BY trace_id, input, output
HAVING quality_votes > 0
