SELECT to_timestamp(floor(epoch(request_time) / 3600) * 3600) AS hour, requester, count(*) AS requests,
       sum(input_token_count)::BIGINT AS input_tokens, sum(output_token_count)::BIGINT AS output_tokens
FROM endpoint_usage
WHERE endpoint_name = 'code-assist-large'
GROUP BY ALL
ORDER BY hour DESC
