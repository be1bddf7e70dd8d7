WITH roots AS (
    -- include brewline.plans.traces/trace_roots
)
SELECT s.trace_id, r.input AS request, r.output AS response, r.state, r.end_ms - r.start_ms AS duration_ms,
       count(*) AS span_count,
       string_agg(s.tool, ',' ORDER BY s.start_ms, s.span_id) FILTER (s.span_id IS DISTINCT FROM r.span_id) AS tools
FROM (SELECT DISTINCT * FROM trace_spans) s
LEFT JOIN roots r ON r.trace_id = s.trace_id
GROUP BY ALL
