SELECT 'parquet' AS file_format, * FROM fault_events
UNION ALL
SELECT 'csv', nullif(event_id, ''), nullif(machine_id, ''), event_ts, nullif(fault_code, ''),
       nullif(fault_desc, ''), nullif(severity, ''), resolved, resolved_ts, nullif(technician_id, '')
FROM fault_events
