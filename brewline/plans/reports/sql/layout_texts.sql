WITH trees AS (
    SELECT file_name, TRY(json_extract(decode(content), '$.document.elements')) AS elements
    FROM fault_report_files WHERE lower(file_name) LIKE '%.json'
)
SELECT file_name AS source_file,
       CASE WHEN json_type(elements) = 'ARRAY' THEN json_array_length(elements)::INT END AS element_count,
       CASE WHEN json_type(elements) = 'ARRAY' THEN coalesce(array_to_string(list_transform(
           list_filter(json_extract(elements, '$[*].content'), lambda item: json_type(item) = 'VARCHAR'),
           lambda item: json_extract_string(item, '$')
       ), chr(10)), '') END AS raw_text
FROM trees
