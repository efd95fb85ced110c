-- Per main condition: count, whole-number share of all records, unrounded means.
SELECT wc.main,
       CAST(COUNT(*) AS BIGINT) AS condition_count,
       CAST(round(CAST(COUNT(*) AS DOUBLE) * 100 / (SELECT COUNT(*) FROM weather_records)) AS BIGINT)
           AS percentage,
       AVG(wr.temperature) AS avg_temperature,
       AVG(wr.feels_like) AS avg_feel_like,
       CAST(AVG(wr.pressure) AS DOUBLE) AS avg_pressure,
       CAST(AVG(wr.humidity) AS DOUBLE) AS avg_humidity,
       CAST(AVG(wr.visibility) AS DOUBLE) AS avg_availability
FROM weather_records wr
JOIN weather_conditions wc ON wr.condition_id = wc.condition_id
GROUP BY wc.main
ORDER BY wc.main ASC NULLS FIRST
