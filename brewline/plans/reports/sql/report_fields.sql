WITH texts AS (
    -- include brewline.plans.reports/pdf_texts
)
SELECT source_file, raw_text,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Machine ID *:(.*)', 1), ' '), '') AS machine_id,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Model *:(.*)', 1), ' '), '') AS machine_model,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Fault Code *:(.*)', 1), ' '), '') AS fault_code,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Issue *:(.*)', 1), ' '), '') AS issue_description,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Location *:(.*)', 1), ' '), '') AS location_name,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Contact *:(.*)', 1), ' '), '') AS contact_name,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Report Date *:(.*)', 1), ' '), '') AS report_date,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Pressure *:(.*)', 1), ' '), '') AS pressure,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Recommended Parts *:(.*)', 1), ' '), '') AS parts,
       nullif(trim(regexp_extract(raw_text, '(?im)^ *Notes *:(.*)', 1), ' '), '') AS technician_notes,
       CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d') AND report_date >= '0001'
            THEN TRY_CAST(report_date AS DATE) END AS report_day
FROM texts
WHERE source_file LIKE '%.pdf'
