WITH reports AS (
    -- include brewline.plans.reports/report_fields
)
SELECT row_number() OVER (ORDER BY report_day DESC NULLS LAST, source_file DESC) AS position,
       source_file, machine_id, fault_code, issue_description, report_date, report_day
FROM reports
