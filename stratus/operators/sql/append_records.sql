-- The observation table after appending one record per valid response.
WITH new AS ({ingested_rows})
SELECT record_id, city_id, condition_id, temperature, feels_like, temp_min, temp_max,
       pressure, humidity, visibility, recorded_at
FROM weather_records
UNION ALL
SELECT record_id, city_id, condition_id, temperature, feels_like, temp_min, temp_max,
       pressure, humidity, visibility, recorded_at
FROM new
