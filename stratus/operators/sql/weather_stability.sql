-- Per city id: 100 x its commonest main's count / its joined record count, two places.
WITH per_main AS (
    SELECT wr.city_id, wc.main, COUNT(*) AS n
    FROM weather_records wr
    JOIN weather_conditions wc ON wr.condition_id = wc.condition_id
    JOIN cities c ON wr.city_id = c.city_id
    GROUP BY wr.city_id, wc.main
), per_city AS (
    SELECT city_id, MAX(n) AS top, SUM(n) AS total FROM per_main GROUP BY city_id
)
SELECT c.city_name, c.country,
       CAST(round(CAST(CAST(p.top AS DOUBLE) / p.total * 100 AS DECIMAL(18, 9)), 2) AS DOUBLE)
           AS stability_percentage
FROM per_city p
JOIN cities c ON p.city_id = c.city_id
ORDER BY stability_percentage DESC
