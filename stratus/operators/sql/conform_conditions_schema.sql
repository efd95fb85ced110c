-- Condition values over the declared limits (main 50, description 100, icon 10 characters).
SELECT condition_id, 'main' AS column_name, CAST(length(main) AS INTEGER) AS length
FROM weather_conditions WHERE length(main) > 50
UNION ALL
SELECT condition_id, 'description', CAST(length(description) AS INTEGER)
FROM weather_conditions WHERE length(description) > 100
UNION ALL
SELECT condition_id, 'icon', CAST(length(icon) AS INTEGER) FROM weather_conditions WHERE length(icon) > 10
