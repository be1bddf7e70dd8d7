SELECT trace_id,
       count(*) FILTER (name = 'answer_quality' AND value = 'Poor') AS poor,
       count(*) FILTER (name = 'answer_quality' AND value = 'Fair') AS fair,
       count(*) FILTER (name = 'answer_quality' AND value = 'Good') AS good,
       count(*) FILTER (name = 'answer_quality' AND value = 'Excellent') AS excellent,
       count(*) FILTER (name = 'grounded_in_data' AND value = 'Yes') AS grounded_yes,
       count(*) FILTER (name = 'grounded_in_data' AND value = 'No') AS grounded_no,
       count(name) - poor - fair - good - excellent - grounded_yes - grounded_no AS invalid
FROM (SELECT DISTINCT trace_id FROM trace_spans)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (comment) FROM trace_assessments) USING (trace_id)
GROUP BY trace_id
