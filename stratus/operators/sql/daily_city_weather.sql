-- Per city and UTC day of observation: records, extremes and mean temperature and humidity.
SELECT r.city_id, c.city_name, c.country, CAST(r.recorded_at AS DATE) AS day,
       count(*) AS record_count,
       min(r.temp_min) AS min_temp,
       max(r.temp_max) AS max_temp,
       avg(r.temperature) AS avg_temperature,
       avg(r.humidity) AS avg_humidity
FROM weather_records r
JOIN cities c ON c.city_id = r.city_id
WHERE r.recorded_at IS NOT NULL
GROUP BY r.city_id, c.city_name, c.country, CAST(r.recorded_at AS DATE)
