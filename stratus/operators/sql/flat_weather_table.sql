-- All observations with their city, condition and newest wind row.
SELECT r.record_id, r.recorded_at, r.city_id, c.city_name, c.country, w.main, w.description, r.temperature, r.feels_like,
       r.temp_min, r.temp_max, r.pressure, r.humidity, r.visibility, g.wind_speed, g.wind_deg
FROM weather_records r
LEFT JOIN cities c USING (city_id)
LEFT JOIN weather_conditions w USING (condition_id)
LEFT JOIN (SELECT * FROM wind_data QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY wind_id DESC) = 1) g USING (record_id)
