-- Newest record per city (time, then record id), then inner joins to city, wind, condition.
WITH ranked AS (
    SELECT record_id, city_id, condition_id, temperature, humidity, recorded_at,
           row_number() OVER (PARTITION BY city_id
                              ORDER BY recorded_at DESC NULLS LAST, record_id DESC) AS rn
    FROM weather_records
    WHERE city_id IS NOT NULL
)
SELECT c.city_id, c.city_name, w.wind_speed, r.temperature, r.humidity, wc.main, r.recorded_at
FROM ranked r
JOIN cities c ON r.city_id = c.city_id
JOIN wind_data w ON r.record_id = w.record_id
JOIN weather_conditions wc ON r.condition_id = wc.condition_id
WHERE r.rn = 1
