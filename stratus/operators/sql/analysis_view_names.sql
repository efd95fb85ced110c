-- The two published analysis views.
SELECT 'temperature_min_max_data' AS view_name
UNION ALL SELECT 'latest_city_weather'
