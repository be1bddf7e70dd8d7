SELECT row_number() OVER (ORDER BY event_ts NULLS LAST, event_id) AS position, event_id, machine_id,
       machine_model, event_ts, fault_code, fault_desc, severity, resolved
FROM (SELECT DISTINCT * FROM fault_events) JOIN machines USING (machine_id)
WHERE location_name = 'Larkfen Quay'
