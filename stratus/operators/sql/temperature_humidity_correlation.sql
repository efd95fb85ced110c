-- Pearson's r over complete (temperature, humidity) pairs; NULL for constant columns.
WITH m AS (
    SELECT regr_sxy(CAST(humidity AS DOUBLE), temperature) AS sxy,
           regr_sxx(CAST(humidity AS DOUBLE), temperature) AS sxx,
           regr_syy(CAST(humidity AS DOUBLE), temperature) AS syy
    FROM weather_records
)
SELECT CASE WHEN sxx * syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END
       AS correlation_coefficient
FROM m
