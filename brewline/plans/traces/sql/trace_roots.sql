SELECT * FROM trace_spans
WHERE parent_span_id IS NULL
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_ms, span_id) = 1
