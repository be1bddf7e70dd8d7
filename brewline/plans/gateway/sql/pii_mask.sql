WITH prompts AS (
    SELECT DISTINCT request_id, request_text AS masked_text FROM endpoint_usage
), without_emails AS (
    SELECT * REPLACE (
        regexp_replace(masked_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g')
        AS masked_text
    ), coalesce(len(
        regexp_extract_all(masked_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
    ), 0)::INT AS emails
    FROM prompts
), without_cards AS (
    SELECT * REPLACE (
        regexp_replace(masked_text, '\b\d{4}([ -]?\d{4}){3}\b', '[CARD]', 'g')
        AS masked_text
    ), coalesce(len(
        regexp_extract_all(masked_text, '\b\d{4}([ -]?\d{4}){3}\b')
    ), 0)::INT AS cards
    FROM without_emails
), without_ssns AS (
    SELECT * REPLACE (
        regexp_replace(masked_text, '\b\d{3}-\d{2}-\d{4}\b', '[SSN]', 'g')
        AS masked_text
    ), coalesce(len(
        regexp_extract_all(masked_text, '\b\d{3}-\d{2}-\d{4}\b')
    ), 0)::INT AS ssns
    FROM without_cards
), without_phones AS (
    SELECT * REPLACE (
        regexp_replace(masked_text, '(\+\d )?(\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b', '[PHONE]', 'g')
        AS masked_text
    ), coalesce(len(
        regexp_extract_all(masked_text, '(\+\d )?(\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b')
    ), 0)::INT AS phones
    FROM without_ssns
), without_ips AS (
    SELECT * REPLACE (
        regexp_replace(masked_text, '\b((25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(25[0-5]|2[0-4]\d|1?\d?\d)\b', '[IP]', 'g')
        AS masked_text
    ), coalesce(len(
        regexp_extract_all(masked_text, '\b((25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(25[0-5]|2[0-4]\d|1?\d?\d)\b')
    ), 0)::INT AS ips
    FROM without_phones
)
SELECT * FROM without_ips
