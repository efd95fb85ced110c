-- Records more than three sample standard deviations from their city's monthly mean temperature.
WITH usable AS (
    SELECT *, date_trunc('month', recorded_at) AS month
    FROM weather_records
    WHERE city_id IS NOT NULL AND recorded_at IS NOT NULL AND temperature IS NOT NULL
),
stats AS (
    SELECT city_id, month, avg(temperature) AS month_mean, stddev_samp(temperature) AS month_stddev
    FROM usable
    GROUP BY city_id, month
)
SELECT u.record_id, u.city_id, c.city_name, c.country, u.recorded_at, u.temperature,
       s.month_mean, s.month_stddev,
       (u.temperature - s.month_mean) / s.month_stddev AS z_score
FROM usable u
JOIN stats s ON s.city_id = u.city_id AND s.month = u.month
JOIN cities c ON c.city_id = u.city_id
WHERE s.month_stddev > 0
  AND abs((u.temperature - s.month_mean) / s.month_stddev) > 3
