WITH codes AS (
    SELECT DISTINCT machine_id, fault_code FROM fault_events WHERE fault_code IS NOT NULL
), target AS (
    SELECT fault_code AS shared FROM codes WHERE machine_id = 'ESM-0000003'
)
SELECT machine_id, count(shared)::INT AS shared_count, string_agg(shared, ',' ORDER BY shared) AS shared_codes,
       count(shared) / (count(*) + (SELECT count(*) FROM target) - count(shared)) AS jaccard
FROM codes LEFT JOIN target ON shared = fault_code
WHERE machine_id <> 'ESM-0000003'
GROUP BY machine_id
HAVING shared_count > 0
