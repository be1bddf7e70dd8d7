WITH filled AS (
    FROM (SELECT 'machines' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM machines)
    UNION ALL BY NAME
    FROM (SELECT 'fault_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fault_events)
    UNION ALL BY NAME
    FROM (SELECT 'service_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM service_orders)
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('install_date', 'last_service') THEN 'date'
            WHEN column_name IN ('event_ts', 'resolved_ts', 'created_ts') THEN 'timestamp'
            WHEN column_name = 'resolved' THEN 'boolean' ELSE 'string' END AS data_type,
       row_count, row_count - with_value AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE with_value)
