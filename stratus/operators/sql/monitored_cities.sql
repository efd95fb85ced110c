-- Distinct observed city ids per city name (inner join, bytewise names).
SELECT c.city_name, CAST(COUNT(DISTINCT r.city_id) AS BIGINT) AS city_count
FROM weather_records r
JOIN cities c ON r.city_id = c.city_id
GROUP BY c.city_name
