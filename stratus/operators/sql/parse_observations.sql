-- One flat observation per valid response.
SELECT seq, city_id, city_name, country, latitude, longitude, main, description, icon,
       temperature, feels_like, temp_min, temp_max, pressure, humidity, visibility,
       wind_speed, wind_deg, recorded_at
FROM ({classified_responses}) c
WHERE outcome = 'inserted'
