SELECT 'machines' AS table_name, 'bad_status' AS rule, count(*) AS rows_checked,
       count(*) FILTER ((status IN ('active', 'degraded', 'offline')) IS NOT TRUE) AS violations FROM machines
UNION ALL SELECT 'fault_events', 'bad_severity', count(*),
       count(*) FILTER ((severity IN ('low', 'medium', 'high', 'critical')) IS NOT TRUE) FROM fault_events
UNION ALL SELECT 'fault_events', 'unknown_machine', count(*),
       count(*) FILTER ((machine_id IN (SELECT machine_id FROM machines)) IS NOT TRUE) FROM fault_events
UNION ALL SELECT 'fault_events', 'missing_time', count(*), count(*) - count(event_ts) FROM fault_events
UNION ALL SELECT 'fault_events', 'bad_resolution', count(*),
       count(*) FILTER (resolved AND (resolved_ts >= event_ts) IS NOT TRUE) FROM fault_events
UNION ALL SELECT 'service_orders', 'bad_status', count(*),
       count(*) FILTER ((status IN ('pending', 'dispatched', 'completed')) IS NOT TRUE) FROM service_orders
UNION ALL SELECT 'service_orders', 'unknown_machine', count(*),
       count(*) FILTER ((machine_id IN (SELECT machine_id FROM machines)) IS NOT TRUE) FROM service_orders
