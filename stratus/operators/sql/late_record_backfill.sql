-- Records stored after one with a later observation time, and by how much they are late.
SELECT record_id, city_id, recorded_at, latest_before,
       date_diff('microsecond', recorded_at, latest_before) // 1000000 AS seconds_late,
       CASE WHEN city_id IS NOT NULL AND city_before > recorded_at
            THEN date_diff('microsecond', recorded_at, city_before) // 1000000 END AS city_seconds_late
FROM (
    SELECT *,
           max(recorded_at) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before,
           max(recorded_at) OVER (PARTITION BY city_id ORDER BY record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS city_before
    FROM weather_records WHERE recorded_at IS NOT NULL
) r
WHERE latest_before > recorded_at
