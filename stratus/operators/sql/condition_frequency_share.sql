-- Rows per condition id (NULL a group) and their unrounded share of all rows.
SELECT condition_id, CAST(COUNT(*) AS BIGINT) AS cnt,
       CAST(COUNT(*) AS DOUBLE) * 100 / (SELECT COUNT(*) FROM weather_records) AS percentage
FROM weather_records
GROUP BY condition_id
