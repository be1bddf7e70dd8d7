WITH reports AS (
    -- include brewline.plans.reports/report_fields
)
SELECT source_file, raw_text, machine_id, machine_model, fault_code, issue_description, location_name,
       contact_name, report_date
FROM reports
