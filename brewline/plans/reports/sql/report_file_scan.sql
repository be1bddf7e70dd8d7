SELECT file_name AS source_file, octet_length(content) AS byte_count, sha256(content) AS content_sha256
FROM fault_report_files
WHERE file_name LIKE '%.pdf'
