WITH pdfs AS (
    -- include brewline.plans.reports/pdf_texts
), layouts AS (
    -- include brewline.plans.reports/layout_texts
), files AS (
    SELECT file_name AS source_file, lower(regexp_extract(file_name, '\.[^.]*$')) AS ending,
           TRY(decode(content)) AS utf8
    FROM fault_report_files
), forms AS (
    SELECT source_file, regexp_replace(regexp_replace(regexp_replace(utf8,
        '(?is)<script([\s/][^>]*)?>.*?</script([\s/][^>]*)?>|<style([\s/][^>]*)?>.*?</style([\s/][^>]*)?>', '', 'g'),
        '(?i)</?(p|div|br|h1)([\s/][^>]*)?>', chr(10), 'g'), '<[^>]*>', '', 'g') AS escaped
    FROM files WHERE ending = '.html'
), texts AS (
    SELECT source_file, raw_text FROM pdfs
    UNION ALL SELECT source_file, raw_text FROM layouts
    UNION ALL SELECT source_file, utf8 FROM files WHERE ending = '.txt'
    UNION ALL SELECT source_file,
        escaped.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&') FROM forms
), split AS (
    SELECT source_file, list_filter(
        list_transform(regexp_split_to_array(raw_text, '[\r\n]'), lambda line: trim(line, ' ' || chr(9))),
        lambda line: line <> ''
    ) AS lines
    FROM texts
), elements AS (
    SELECT source_file, generate_subscripts(lines, 1) AS element_no, unnest(lines) AS content FROM split
)
SELECT source_file, coalesce(element_no, 0)::INT AS element_no, content,
       CASE WHEN content IS NOT NULL THEN NULL
            WHEN ending IN ('.pdf', '.json', '.txt', '.html') THEN 'unreadable' ELSE 'unsupported' END AS error
FROM files LEFT JOIN elements USING (source_file)
