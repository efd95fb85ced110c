-- New records only, skipping a valid response whose (city, observation time) is already
-- stored or held by a lower-seq valid response.
WITH obs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city_id, recorded_at ORDER BY seq) AS copy
        FROM ({classified_responses}) c
        WHERE outcome = 'inserted'
    ) o
    WHERE copy = 1
      AND NOT EXISTS (SELECT 1 FROM weather_records r
                      WHERE r.city_id = o.city_id AND r.recorded_at = o.recorded_at)
),
triples AS (SELECT main, description, icon, min(seq) AS first_seq FROM obs GROUP BY ALL),
unseen AS (
    SELECT * FROM triples t
    WHERE NOT EXISTS (SELECT 1 FROM weather_conditions w
                      WHERE w.main IS NOT DISTINCT FROM t.main
                        AND w.description IS NOT DISTINCT FROM t.description
                        AND w.icon IS NOT DISTINCT FROM t.icon)
),
conditions AS (
    SELECT condition_id, main, description, icon FROM weather_conditions
    UNION ALL
    SELECT (SELECT coalesce(max(condition_id), 0) FROM weather_conditions)
               + row_number() OVER (ORDER BY first_seq), main, description, icon
    FROM unseen
),
ranked AS (SELECT *, row_number() OVER (ORDER BY seq) AS rk FROM obs)
SELECT (SELECT coalesce(max(record_id), 0) FROM weather_records) + rk AS record_id,
       o.city_id,
       (SELECT min(k.condition_id) FROM conditions k
        WHERE k.main IS NOT DISTINCT FROM o.main
          AND k.description IS NOT DISTINCT FROM o.description
          AND k.icon IS NOT DISTINCT FROM o.icon) AS condition_id,
       temperature, feels_like, temp_min, temp_max, pressure, humidity, visibility, recorded_at
FROM ranked o
