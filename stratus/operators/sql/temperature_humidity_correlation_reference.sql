-- The raw-sum formula: sums skip NULLs, n counts every row.
WITH s AS (
    SELECT CAST(COUNT(*) AS DOUBLE) AS n,
           SUM(temperature) AS st,
           CAST(SUM(humidity) AS DOUBLE) AS sh,
           SUM(temperature * temperature) AS stt,
           SUM(CAST(humidity AS DOUBLE) * humidity) AS shh,
           SUM(temperature * humidity) AS sth
    FROM weather_records
)
SELECT CASE WHEN n > 0 AND (stt - st * st / n) * (shh - sh * sh / n) > 0
            THEN (sth - st * sh / n) / sqrt((stt - st * st / n) * (shh - sh * sh / n)) END
       AS correlation_coefficient
FROM s
