WITH latest AS (
    -- include brewline.plans.reports/latest_report_per_machine
), faults AS (
    SELECT machine_id, count(DISTINCT event_id) AS logged,
           count(DISTINCT event_id) FILTER (resolved IS NOT TRUE) AS unresolved,
           first(fault_code ORDER BY event_ts DESC, event_id DESC) FILTER (event_ts IS NOT NULL) AS last_fault_code
    FROM fault_events GROUP BY machine_id
), order_rows AS (
    SELECT *, bool_or(status = 'completed') OVER (PARTITION BY machine_id, order_id, created_ts) AS done
    FROM service_orders
), ordered AS (
    SELECT machine_id, count(DISTINCT (order_id, created_ts)) FILTER (NOT done) AS waiting,
           count(DISTINCT (order_id, created_ts)) FILTER (done) AS finished,
           string_agg(DISTINCT part_id, ',' ORDER BY part_id) FILTER (NOT done) AS parts_on_order
    FROM order_rows GROUP BY machine_id
)
SELECT machine_id, status, (DATE '2026-07-21' - install_date)::INT AS age_days, last_service,
       coalesce(logged, 0) AS fault_count, coalesce(unresolved, 0) AS open_faults, last_fault_code,
       issue_description AS latest_complaint, coalesce(waiting, 0) AS open_orders,
       coalesce(finished, 0) AS completed_orders, parts_on_order
FROM machines
LEFT JOIN faults USING (machine_id)
LEFT JOIN latest USING (machine_id)
LEFT JOIN ordered USING (machine_id)
