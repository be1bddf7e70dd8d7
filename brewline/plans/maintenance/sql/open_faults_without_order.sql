WITH part_orders AS (
    SELECT machine_model, fault_code, part_id, count(DISTINCT (order_id, machine_id, created_ts)) AS placed
    FROM service_orders JOIN machines USING (machine_id)
    WHERE part_id IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT machine_model, fault_code, first(part_id ORDER BY placed DESC, part_id) AS suggested_part_id
    FROM part_orders GROUP BY ALL
)
SELECT DISTINCT e.event_id, e.machine_id, e.event_ts, e.fault_code, e.severity, u.suggested_part_id
FROM fault_events e
JOIN machines m ON m.machine_id = e.machine_id
LEFT JOIN usual u ON u.machine_model = m.machine_model AND u.fault_code = e.fault_code
WHERE e.resolved IS NOT TRUE AND e.event_ts IS NOT NULL AND e.fault_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM service_orders o
    WHERE o.machine_id = e.machine_id AND o.fault_code = e.fault_code AND o.created_ts >= e.event_ts
)
