-- Last write wins: each observed city takes its highest-seq valid response, NULLs included.
WITH obs AS (SELECT * FROM ({classified_responses}) c WHERE outcome = 'inserted'),
latest AS (
    SELECT city_id, city_name, country, latitude, longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY seq DESC) AS rn FROM obs) o
    WHERE rn = 1
)
SELECT city_id, city_name, country, latitude, longitude
FROM cities WHERE city_id NOT IN (SELECT city_id FROM latest)
UNION ALL
SELECT * FROM latest
