SELECT machine_id, location_name, machine_model, status
FROM machines
WHERE machine_id IN (SELECT machine_id FROM fault_events WHERE fault_code = 'PR-21')
