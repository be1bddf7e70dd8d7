WITH requests AS (
    SELECT DISTINCT request_id, request_time, requester,
           date_trunc('month', make_timestamp(epoch_us(request_time)))::DATE AS month_start,
           coalesce(input_token_count, 0) + coalesce(output_token_count, 0) AS tokens
    FROM endpoint_usage WHERE requester IS NOT NULL
), metered AS (
    SELECT *, sum(tokens) OVER so_far AS spent, count(*) OVER whole - count(*) OVER so_far AS later_requests,
           (sum(tokens) OVER whole)::BIGINT AS total_tokens
    FROM requests
    WINDOW whole AS (PARTITION BY requester, month_start),
           so_far AS (PARTITION BY requester, month_start ORDER BY request_time, request_id)
)
SELECT requester, month_start, request_id AS crossing_request_id, request_time AS crossed_at,
       later_requests, total_tokens
FROM metered
WHERE spent > 20000
QUALIFY row_number() OVER (PARTITION BY requester, month_start ORDER BY request_time, request_id) = 1
