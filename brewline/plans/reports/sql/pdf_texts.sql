WITH decoded AS (
    SELECT file_name, array_to_string(
        list_transform(regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ) AS source
    FROM fault_report_files WHERE lower(file_name) LIKE '%.pdf'
), shown AS (
    SELECT *, list_filter(string_split(source, chr(10)), lambda line: line LIKE '(%) Tj T*') AS lines FROM decoded
)
SELECT file_name AS source_file,
       CASE WHEN starts_with(source, '%PDF-') AND contains(source, '%%EOF') AND len(lines) > 0 THEN array_to_string(
           list_transform(lines, lambda line: regexp_replace(line[2:-8], '\\(.)', '\1', 'g')), chr(10)
       ) END AS raw_text
FROM shown
