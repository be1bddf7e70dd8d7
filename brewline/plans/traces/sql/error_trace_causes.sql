WITH roots AS (
    -- include brewline.plans.traces/trace_roots
), failures AS (
    SELECT DISTINCT * FROM trace_spans WHERE state = 'ERROR'
)
SELECT r.trace_id, r.input AS request, (SELECT count(*) FROM failures a WHERE a.trace_id = r.trace_id) AS error_spans,
       f.span_id AS cause_span_id, f.tool AS cause_tool, f.output AS cause_output
FROM roots r
JOIN failures f ON f.trace_id = r.trace_id
WHERE r.state = 'ERROR'
  AND NOT EXISTS (SELECT 1 FROM failures c WHERE c.trace_id = f.trace_id AND c.parent_span_id = f.span_id)
QUALIFY row_number() OVER (PARTITION BY r.trace_id ORDER BY f.start_ms, f.span_id) = 1
