WITH RECURSIVE spans AS (
    SELECT DISTINCT * FROM trace_spans
), placed AS (
    SELECT span_id, trace_id, 0 AS depth, NULL::VARCHAR AS branch_tool, start_ms AS root_start
    FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT s.span_id, s.trace_id, p.depth + 1, coalesce(p.branch_tool, s.tool), p.root_start
    FROM spans s JOIN placed p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
)
SELECT span_id, trace_id, tool, depth, branch_tool, start_ms - root_start AS offset_ms,
       end_ms - start_ms AS duration_ms
FROM spans LEFT JOIN placed USING (span_id, trace_id)
