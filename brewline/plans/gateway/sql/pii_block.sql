WITH screened AS (
    SELECT DISTINCT request_id, nullif(concat_ws(',',
        CASE WHEN regexp_matches(request_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
             THEN 'email' END,
        CASE WHEN regexp_matches(request_text, '\b\d{4}([ -]?\d{4}){3}\b')
             THEN 'card' END,
        CASE WHEN regexp_matches(request_text, '\b\d{3}-\d{2}-\d{4}\b')
             THEN 'ssn' END,
        CASE WHEN regexp_matches(request_text, '(\+\d )?(\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b')
             THEN 'phone' END,
        CASE WHEN regexp_matches(request_text, '\b((25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(25[0-5]|2[0-4]\d|1?\d?\d)\b')
             THEN 'ip' END
    ), '') AS kinds
    FROM endpoint_usage
)
SELECT request_id, CASE WHEN kinds IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, kinds FROM screened
