-- City days that gain observations from valid responses, over all their observations.
WITH observed AS (
    SELECT city_id, CAST(recorded_at AS DATE) AS day, temperature, humidity, 1 AS stored FROM weather_records
    UNION ALL
    SELECT city_id, CAST(recorded_at AS DATE), temperature, humidity, 0
    FROM ({classified_responses}) c WHERE outcome = 'inserted'
)
SELECT city_id, day, sum(stored) AS old_count, count(*) AS observation_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM observed
WHERE city_id IS NOT NULL AND day IS NOT NULL
GROUP BY city_id, day
HAVING sum(stored) < count(*)
