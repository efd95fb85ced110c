-- Cities per country code (bytewise, NULL a group) and their unrounded share of all cities.
SELECT country, CAST(COUNT(*) AS BIGINT) AS cnt,
       CAST(COUNT(*) AS DOUBLE) * 100 / (SELECT COUNT(*) FROM cities) AS percentage
FROM cities
GROUP BY country
