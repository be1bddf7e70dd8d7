WITH counted AS (
    -- include brewline.plans.maintenance/fault_window_counts
)
SELECT machine_id, fault_code, max(window_count) AS peak_count,
       first(event_ts ORDER BY window_count DESC, event_ts) AS peak_ts, count(*) AS total_events
FROM counted
GROUP BY machine_id, fault_code
HAVING peak_count >= 3
