SELECT requester, endpoint_name, count(*) AS calls, sum(input_token_count)::BIGINT AS input_tokens,
       sum(output_token_count)::BIGINT AS output_tokens, avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM endpoint_usage)
WHERE request_time >= TIMESTAMPTZ '2026-07-14 00:00:00+00' AND request_time < TIMESTAMPTZ '2026-07-21 00:00:00+00'
GROUP BY ALL
