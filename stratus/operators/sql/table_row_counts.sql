-- Rows of each stored table: what an exact export and reload must write and load.
SELECT 'cities' AS table_name, count(*) AS rows_exported, count(*) AS rows_imported FROM cities
UNION ALL SELECT 'weather_conditions', count(*), count(*) FROM weather_conditions
UNION ALL SELECT 'weather_records', count(*), count(*) FROM weather_records
UNION ALL SELECT 'wind_data', count(*), count(*) FROM wind_data
