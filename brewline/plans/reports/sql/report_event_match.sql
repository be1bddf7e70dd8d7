WITH reports AS (
    -- include brewline.plans.reports/report_fields
)
SELECT r.source_file, r.machine_id, r.fault_code, r.report_day,
       EXISTS (SELECT 1 FROM machines m WHERE m.machine_id = r.machine_id) AS machine_known, e.event_id, e.event_ts
FROM reports r
LEFT JOIN fault_events e ON e.machine_id = r.machine_id AND e.fault_code = r.fault_code
                        AND make_timestamp(epoch_us(e.event_ts))::DATE BETWEEN r.report_day - 7 AND r.report_day
QUALIFY row_number() OVER (PARTITION BY r.source_file ORDER BY e.event_ts DESC, e.event_id DESC) = 1
