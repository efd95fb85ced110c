-- Records minus later copies of the same (city, observation time); rows with a NULL
-- city or time all stay.
SELECT record_id, city_id, condition_id, temperature, feels_like, temp_min, temp_max,
       pressure, humidity, visibility, recorded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, recorded_at ORDER BY record_id) AS copy
    FROM weather_records
) r
WHERE city_id IS NULL OR recorded_at IS NULL OR copy = 1
