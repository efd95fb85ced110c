-- (city, observation time) pairs held by several records and whether the copies agree.
SELECT city_id, recorded_at, CAST(count(*) AS BIGINT) AS record_count,
       min(record_id) AS first_record_id,
       count(DISTINCT {'c': condition_id, 't': temperature, 'f': feels_like, 'lo': temp_min,
                       'hi': temp_max, 'p': pressure, 'h': humidity, 'v': visibility}) = 1 AS identical
FROM weather_records
WHERE city_id IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY city_id, recorded_at
HAVING count(*) > 1
