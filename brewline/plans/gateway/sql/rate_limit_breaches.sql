WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY requester, endpoint_name ORDER BY epoch_us(request_time)
        RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW
    ) AS recent
    FROM (SELECT DISTINCT * FROM endpoint_usage WHERE requester IS NOT NULL)
)
SELECT requester, endpoint_name, count(*) AS requests, count(*) FILTER (recent > 3) AS requests_over_limit,
       max(recent) AS peak_requests, min(request_time) FILTER (recent > 3) AS first_breach_at
FROM counted
GROUP BY requester, endpoint_name
HAVING peak_requests > 3
