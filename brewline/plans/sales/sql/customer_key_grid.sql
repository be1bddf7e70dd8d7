SELECT store_key, local_id::INT AS local_id,
       TRY_CAST(store_key::HUGEINT * 100000 + local_id AS BIGINT) AS customer_key,
       CASE WHEN local_id <= 80 THEN 'Loyalist' WHEN local_id <= 500 THEN 'Regular' ELSE 'Occasional' END
           AS loyalty_segment,
       CASE WHEN is_online THEN 'Online' ELSE 'In-store' END AS channel_preference,
       is_online OR local_id <= 150 AS is_home_barista,
       CASE WHEN is_online THEN 'Various / Online' ELSE city END AS city
FROM (SELECT *, unnest(generate_series(1, 2000)) AS local_id FROM dim_store)
