-- Monthly means of each city beside those of the same month one year earlier.
WITH months AS (
    SELECT city_id, CAST(date_trunc('month', recorded_at) AS DATE) AS month, count(*) AS record_count,
           avg(temperature) AS temperature, avg(humidity) AS humidity
    FROM weather_records WHERE city_id IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL
)
SELECT m.city_id, m.month, m.record_count, m.temperature, b.temperature, m.humidity, b.humidity
FROM months m
LEFT JOIN months b ON b.city_id = m.city_id AND b.month = m.month - INTERVAL 1 YEAR
