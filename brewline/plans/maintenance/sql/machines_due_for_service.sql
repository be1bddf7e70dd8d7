SELECT machine_id, location_name, status, last_service,
       (DATE '2026-07-21' - last_service)::INT AS days_since_service
FROM machines
WHERE last_service IS NULL OR DATE '2026-07-21' - last_service > 365
