WITH judged AS (
    SELECT DISTINCT request_id, request_text, CASE
        WHEN requester IS NULL THEN 'anonymous'
        WHEN regexp_matches(folded, '\b(drop[ \t\r\n]+table|delete[ \t\r\n]+from)\b') THEN 'destructive'
        WHEN regexp_matches(folded, '\b(password|api[ \t\r\n]+key|production)\b') THEN 'sensitive'
        WHEN input_token_count > 5000 THEN 'oversized' END AS rule_name
    FROM (
        SELECT *, translate(request_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM endpoint_usage
    )
)
SELECT request_id, request_text,
       CASE WHEN rule_name IS NULL THEN 'ALLOW' WHEN rule_name IN ('anonymous', 'destructive') THEN 'DENY'
            ELSE 'ASK' END AS decision,
       rule_name
FROM judged
