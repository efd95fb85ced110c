-- Child rows whose non-null reference matches no parent row.
SELECT 'record_city' AS relation, record_id AS child_id, city_id AS missing_key
FROM weather_records r
WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = r.city_id)
UNION ALL
SELECT 'record_condition', record_id, condition_id
FROM weather_records r
WHERE condition_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_conditions c WHERE c.condition_id = r.condition_id)
UNION ALL
SELECT 'wind_record', wind_id, record_id
FROM wind_data w
WHERE record_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_records r WHERE r.record_id = w.record_id)
