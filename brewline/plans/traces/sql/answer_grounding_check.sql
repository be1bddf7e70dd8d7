WITH roots AS (
    -- include brewline.plans.traces/trace_roots
), claims AS (
    SELECT DISTINCT trace_id, span_id, unnest(
        regexp_extract_all(output, '\b[A-Z]{2}-\d{2}\b') || regexp_extract_all(output, '\bPRT-\d{5}\b')
        || regexp_extract_all(output, '\b\d+\.\d+ bar\b')
    ) AS claim
    FROM trace_spans
), checked AS (
    SELECT r.trace_id, c.claim, EXISTS (
        SELECT 1 FROM claims o WHERE o.trace_id = r.trace_id AND o.span_id <> r.span_id AND o.claim = c.claim
    ) AS supported
    FROM roots r LEFT JOIN claims c ON c.span_id = r.span_id
    WHERE r.output IS NOT NULL
)
SELECT trace_id, count(claim)::INT AS claim_count,
       string_agg(claim, ',' ORDER BY claim) FILTER (NOT supported) AS unsupported, unsupported IS NULL AS grounded
FROM checked
GROUP BY trace_id
