-- Highest temp_max and lowest temp_min, rounded half-up to two places.
SELECT CAST(round(CAST(max(temp_max) AS DECIMAL(18, 9)), 2) AS DOUBLE) AS max_temp,
       CAST(round(CAST(min(temp_min) AS DECIMAL(18, 9)), 2) AS DOUBLE) AS min_temp
FROM weather_records
