-- Stored cities whose latest valid response differs in name, country or coordinates.
WITH obs AS (SELECT * FROM ({classified_responses}) c WHERE outcome = 'inserted'),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY seq DESC) AS rn
                   FROM obs) o
    WHERE rn = 1
)
SELECT s.city_id, s.city_name AS old_city_name, l.city_name AS new_city_name,
       s.country AS old_country, l.country AS new_country,
       (s.latitude IS DISTINCT FROM l.latitude OR s.longitude IS DISTINCT FROM l.longitude)
           AS coordinates_changed
FROM cities s JOIN latest l ON s.city_id = l.city_id
WHERE s.city_name IS DISTINCT FROM l.city_name OR s.country IS DISTINCT FROM l.country
   OR s.latitude IS DISTINCT FROM l.latitude OR s.longitude IS DISTINCT FROM l.longitude
