-- NULL and repeated primary keys of the four stored tables.
SELECT 'cities' AS table_name, city_id AS key_value,
       CASE WHEN city_id IS NULL THEN 'null' ELSE 'repeated' END AS problem,
       CAST(count(*) AS BIGINT) AS row_count
FROM cities GROUP BY city_id HAVING city_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'weather_conditions', condition_id, CASE WHEN condition_id IS NULL THEN 'null' ELSE 'repeated' END,
       count(*)
FROM weather_conditions GROUP BY condition_id HAVING condition_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'weather_records', record_id, CASE WHEN record_id IS NULL THEN 'null' ELSE 'repeated' END,
       count(*)
FROM weather_records GROUP BY record_id HAVING record_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'wind_data', wind_id, CASE WHEN wind_id IS NULL THEN 'null' ELSE 'repeated' END, count(*)
FROM wind_data GROUP BY wind_id HAVING wind_id IS NULL OR count(*) > 1
