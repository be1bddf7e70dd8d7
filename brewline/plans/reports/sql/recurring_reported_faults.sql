WITH reports AS (
    -- include brewline.plans.reports/report_fields
)
SELECT machine_id, count(DISTINCT raw_text) AS complaints, min(report_day) AS first_day,
       max(report_day) AS last_day, string_agg(DISTINCT fault_code, ',' ORDER BY fault_code) AS fault_codes
FROM reports
WHERE machine_id IS NOT NULL AND issue_description ILIKE '%pressure%'
GROUP BY machine_id
HAVING complaints >= 2
