WITH reports AS (
    -- include brewline.plans.reports/report_fields
)
SELECT machine_id, source_file, report_day, fault_code, issue_description,
       count(*) OVER (PARTITION BY machine_id) AS report_count
FROM reports
WHERE machine_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY report_day DESC NULLS LAST, source_file DESC) = 1
