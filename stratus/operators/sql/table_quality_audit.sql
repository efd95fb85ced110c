-- Sixteen violation counts across the stored tables, zeros included.
WITH rep AS (
    SELECT 'cities' AS t, 'city_id' AS c, count(*) FILTER (WHERE city_id IS NULL) AS nulls,
           count(*) FILTER (WHERE city_id IN (SELECT city_id FROM cities GROUP BY 1 HAVING count(*) > 1)) AS reps
    FROM cities
    UNION ALL
    SELECT 'weather_conditions', 'condition_id', count(*) FILTER (WHERE condition_id IS NULL),
           count(*) FILTER (WHERE condition_id IN (SELECT condition_id FROM weather_conditions GROUP BY 1 HAVING count(*) > 1))
    FROM weather_conditions
    UNION ALL
    SELECT 'weather_records', 'record_id', count(*) FILTER (WHERE record_id IS NULL),
           count(*) FILTER (WHERE record_id IN (SELECT record_id FROM weather_records GROUP BY 1 HAVING count(*) > 1))
    FROM weather_records
    UNION ALL
    SELECT 'wind_data', 'wind_id', count(*) FILTER (WHERE wind_id IS NULL),
           count(*) FILTER (WHERE wind_id IN (SELECT wind_id FROM wind_data GROUP BY 1 HAVING count(*) > 1))
    FROM wind_data
)
SELECT t AS table_name, c AS column_name, 'null_key' AS check_name, CAST(nulls AS BIGINT) AS violations FROM rep
UNION ALL
SELECT t, c, 'repeated_key', reps FROM rep
UNION ALL
SELECT 'weather_records', 'city_id', 'orphan', count(*) FROM weather_records r
WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = r.city_id)
UNION ALL
SELECT 'weather_records', 'condition_id', 'orphan', count(*) FROM weather_records r
WHERE condition_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_conditions c WHERE c.condition_id = r.condition_id)
UNION ALL
SELECT 'wind_data', 'record_id', 'orphan', count(*) FROM wind_data w
WHERE record_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM weather_records r WHERE r.record_id = w.record_id)
UNION ALL
SELECT 'cities', 'city_name', 'too_long', count(*) FROM cities WHERE length(city_name) > 50
UNION ALL
SELECT 'cities', 'country', 'too_long', count(*) FROM cities WHERE length(country) > 5
UNION ALL
SELECT 'weather_conditions', 'main', 'too_long', count(*) FROM weather_conditions WHERE length(main) > 50
UNION ALL
SELECT 'weather_conditions', 'description', 'too_long', count(*) FROM weather_conditions WHERE length(description) > 100
UNION ALL
SELECT 'weather_conditions', 'icon', 'too_long', count(*) FROM weather_conditions WHERE length(icon) > 10
