-- One row per distinct triple with its lowest id and how many rows carried it.
SELECT min(condition_id) AS condition_id, main, description, icon,
       CAST(count(*) AS BIGINT) AS merged_count
FROM weather_conditions
GROUP BY main, description, icon
