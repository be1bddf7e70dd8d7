SELECT machine_id, location_name, count(DISTINCT event_id) AS fault_count,
       count(DISTINCT event_id) FILTER (resolved IS NOT TRUE) AS open_faults,
       string_agg(DISTINCT fault_code, ',' ORDER BY fault_code) AS fault_codes
FROM machines JOIN fault_events USING (machine_id)
WHERE event_ts >= TIMESTAMPTZ '2026-07-14 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-07-21 00:00:00+00'
GROUP BY ALL
