-- First write wins: unseen cities are added from their lowest-seq valid response.
WITH obs AS (SELECT * FROM ({classified_responses}) c WHERE outcome = 'inserted'),
first AS (
    SELECT city_id, city_name, country, latitude, longitude
    FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY seq) AS rn FROM obs) o
    WHERE rn = 1
)
SELECT city_id, city_name, country, latitude, longitude FROM cities
UNION ALL
SELECT * FROM first WHERE city_id NOT IN (SELECT city_id FROM cities)
