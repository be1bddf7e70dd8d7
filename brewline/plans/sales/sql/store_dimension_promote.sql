SELECT store_key, nullif(store_name, '') AS store_name, nullif(store_type, '') AS store_type,
       nullif(city, '') AS city, nullif(neighborhood_or_channel, '') AS neighborhood_or_channel,
       is_online, store_area_sqm, seating_capacity, num_employees,
       nullif(store_manager, '') AS store_manager, tax_rate, nullif(country_name, '') AS country_name,
       nullif(country_iso2, '') AS country_iso2, nullif(country_iso3, '') AS country_iso3,
       nullif(state_province, '') AS state_province, nullif(state_iso2, '') AS state_iso2,
       nullif(county_district, '') AS county_district, nullif(postal_code, '') AS postal_code,
       latitude, longitude
FROM dim_store
