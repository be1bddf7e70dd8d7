WITH spans AS (
    SELECT DISTINCT *, CASE WHEN end_ms >= start_ms THEN end_ms - start_ms END AS ms FROM trace_spans
), clipped AS (
    SELECT p.trace_id, p.span_id, c.span_id AS child,
           greatest(c.start_ms, p.start_ms) AS enters, least(c.end_ms, p.end_ms) AS leaves
    FROM spans p JOIN spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
    WHERE p.ms IS NOT NULL AND c.ms IS NOT NULL
), added AS (
    SELECT trace_id, span_id, greatest(0, leaves - greatest(enters, max(leaves) OVER (
        PARTITION BY trace_id, span_id ORDER BY enters, child ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS new_ms
    FROM clipped
)
SELECT tool, count(*) AS calls, count(*) FILTER (state = 'ERROR') AS errors, sum(ms)::BIGINT AS total_ms,
       sum(ms - coalesce(covered, 0))::BIGINT AS own_ms, max(ms) AS slowest_ms
FROM spans LEFT JOIN (SELECT trace_id, span_id, sum(new_ms) AS covered FROM added GROUP BY ALL) USING (trace_id, span_id)
GROUP BY tool
