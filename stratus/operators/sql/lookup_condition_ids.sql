-- Lowest stored id of each valid observation's weather[0] triple, NULLs equal.
WITH obs AS (SELECT * FROM ({classified_responses}) c WHERE outcome = 'inserted')
SELECT o.seq,
       (SELECT min(w.condition_id) FROM weather_conditions w
        WHERE w.main IS NOT DISTINCT FROM o.main
          AND w.description IS NOT DISTINCT FROM o.description
          AND w.icon IS NOT DISTINCT FROM o.icon) AS condition_id
FROM obs o
