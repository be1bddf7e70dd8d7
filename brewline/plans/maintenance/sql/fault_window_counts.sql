SELECT event_id, machine_id, fault_code, event_ts, count(*) OVER (
    PARTITION BY machine_id, fault_code ORDER BY epoch_us(event_ts)
    RANGE BETWEEN 18 * 86400000000 PRECEDING AND CURRENT ROW
) AS window_count
FROM (SELECT DISTINCT * FROM fault_events)
WHERE machine_id IS NOT NULL AND fault_code IS NOT NULL AND event_ts IS NOT NULL
