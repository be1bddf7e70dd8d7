WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
        [('0x' || substr(sha256(concat('1:', doc_id)), 8 * part + 1, 8))::BIGINT FOR part IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || substr(body, 1, low) AS prefix, '<S>' || substr(body, high + 1) AS suffix,
        '<M>' || substr(body, low + 1, high - low) AS middle
    FROM drawn
)
SELECT doc_id, n, form, if(form <> 'plain', low, NULL) AS prefix_chars,
    if(form <> 'plain', high - low, NULL) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
           ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
