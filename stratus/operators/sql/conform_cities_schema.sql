-- City values over the declared limits (name 50, country 5 characters).
SELECT city_id, 'city_name' AS column_name, CAST(length(city_name) AS INTEGER) AS length
FROM cities WHERE length(city_name) > 50
UNION ALL
SELECT city_id, 'country', CAST(length(country) AS INTEGER) FROM cities WHERE length(country) > 5
