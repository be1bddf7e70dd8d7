WITH fleet AS (
    SELECT m.machine_id, m.location_name, m.status, m.last_service, count(DISTINCT e.event_id) AS open_faults,
           min(CASE e.severity WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 WHEN 'low' THEN 4 END)
               AS worst
    FROM machines m
    LEFT JOIN fault_events e ON e.machine_id = m.machine_id AND e.resolved IS NOT TRUE
    GROUP BY ALL
), reasoned AS (
    SELECT *, concat_ws(',',
        CASE WHEN status IS DISTINCT FROM 'active' THEN 'not_active' END,
        CASE WHEN open_faults > 0 THEN 'open_fault' END,
        CASE WHEN last_service IS NULL OR DATE '2026-07-21' - last_service > 365 THEN 'overdue' END) AS reasons
    FROM fleet
)
SELECT row_number() OVER (ORDER BY worst NULLS LAST, open_faults DESC, machine_id) AS position, machine_id,
       location_name, reasons, open_faults, ['critical', 'high', 'medium', 'low'][worst] AS worst_severity
FROM reasoned
WHERE reasons <> ''
