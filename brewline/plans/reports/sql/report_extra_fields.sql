WITH reports AS (
    -- include brewline.plans.reports/report_fields
)
SELECT source_file, machine_id,
       TRY_CAST(regexp_extract(pressure, '(?i)^(\d+(\.\d+)?) *bar$', 1) AS DOUBLE) AS pressure_bar,
       nullif(array_to_string(list_sort(list_distinct(
           list_transform(string_split(parts, ','), lambda part: nullif(trim(part, ' '), ''))
       )), ','), '') AS recommended_parts,
       technician_notes
FROM reports
