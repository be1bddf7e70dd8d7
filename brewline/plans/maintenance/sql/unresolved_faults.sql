SELECT m.machine_id, m.location_name, count(DISTINCT e.event_id) AS open_faults, min(e.event_ts) AS oldest_open_ts
FROM machines m
LEFT JOIN fault_events e ON e.machine_id = m.machine_id AND e.resolved IS NOT TRUE
GROUP BY ALL
