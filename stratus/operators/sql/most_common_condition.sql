-- Most frequent main condition per country; ties to the smallest main, NULL first.
WITH counts AS (
    SELECT c.country, wc.main, COUNT(*) AS n
    FROM weather_records wr
    JOIN cities c ON wr.city_id = c.city_id
    JOIN weather_conditions wc ON wr.condition_id = wc.condition_id
    GROUP BY c.country, wc.main
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, main ASC NULLS FIRST) AS rn
    FROM counts
)
SELECT country, main AS most_common_condition, CAST(n AS BIGINT) AS condition_count
FROM ranked
WHERE rn = 1
ORDER BY country ASC NULLS FIRST
