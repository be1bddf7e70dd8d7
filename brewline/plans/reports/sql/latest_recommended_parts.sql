WITH latest AS (
    -- include brewline.plans.reports/latest_report_per_machine
), extras AS (
    -- include brewline.plans.reports/report_extra_fields
), advised AS (
    SELECT machine_id, unnest(string_split(recommended_parts, ',')) AS part_id, source_file, report_day
    FROM latest JOIN extras USING (source_file, machine_id)
)
SELECT *, (
    SELECT max(created_ts) FROM service_orders o WHERE o.machine_id = a.machine_id AND o.part_id = a.part_id
) AS last_ordered_ts
FROM advised a
