-- The stored observation table as it is: what an exact CSV round trip must give back.
SELECT record_id, city_id, condition_id, temperature, feels_like, temp_min, temp_max,
       pressure, humidity, visibility, recorded_at
FROM weather_records
