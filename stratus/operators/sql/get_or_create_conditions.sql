-- Stored conditions plus unseen weather[0] triples, numbered after the maximum by first seq.
WITH obs AS (SELECT * FROM ({classified_responses}) c WHERE outcome = 'inserted'),
triples AS (SELECT main, description, icon, min(seq) AS first_seq FROM obs GROUP BY ALL),
unseen AS (
    SELECT * FROM triples t
    WHERE NOT EXISTS (SELECT 1 FROM weather_conditions w
                      WHERE w.main IS NOT DISTINCT FROM t.main
                        AND w.description IS NOT DISTINCT FROM t.description
                        AND w.icon IS NOT DISTINCT FROM t.icon)
)
SELECT condition_id, main, description, icon FROM weather_conditions
UNION ALL
SELECT (SELECT coalesce(max(condition_id), 0) FROM weather_conditions)
           + row_number() OVER (ORDER BY first_seq) AS condition_id,
       main, description, icon
FROM unseen
