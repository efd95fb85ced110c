-- Every distinct landed response with its outcome, the first problem of its body and,
-- for stored ones, the flat observation.  A shared building block of the other
-- statements, which include it by name.
--
-- A key is present when json_type finds it (a JSON null gives 'NULL', an absent key
-- SQL NULL).  A used number must be a JSON number, integral for integer fields;
-- objects and arrays must be objects and arrays.  Text fields take any value.
SELECT
    seq, request_key, status_code, body, fetched_at,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
         WHEN reason IS NOT NULL THEN 'rejected'
         ELSE 'inserted' END AS outcome,
    CASE WHEN status_code = 200 THEN reason END AS reason,
    TRY_CAST(json_extract(j, '$.id') AS BIGINT) AS city_id,
    json_extract_string(j, '$.name') AS city_name,
    json_extract_string(j, '$.sys.country') AS country,
    TRY_CAST(round(CAST(json_extract(j, '$.coord.lat') AS DOUBLE), 5) AS DECIMAL(8, 5)) AS latitude,
    TRY_CAST(round(CAST(json_extract(j, '$.coord.lon') AS DOUBLE), 5) AS DECIMAL(8, 5)) AS longitude,
    json_extract_string(j, '$.weather[0].main') AS main,
    json_extract_string(j, '$.weather[0].description') AS description,
    json_extract_string(j, '$.weather[0].icon') AS icon,
    TRY_CAST(json_extract(j, '$.main.temp') AS DOUBLE) AS temperature,
    TRY_CAST(json_extract(j, '$.main.feels_like') AS DOUBLE) AS feels_like,
    TRY_CAST(json_extract(j, '$.main.temp_min') AS DOUBLE) AS temp_min,
    TRY_CAST(json_extract(j, '$.main.temp_max') AS DOUBLE) AS temp_max,
    TRY_CAST(json_extract(j, '$.main.pressure') AS INTEGER) AS pressure,
    TRY_CAST(json_extract(j, '$.main.humidity') AS INTEGER) AS humidity,
    TRY_CAST(json_extract(j, '$.visibility') AS INTEGER) AS visibility,
    TRY_CAST(json_extract(j, '$.wind.speed') AS DOUBLE) AS wind_speed,
    TRY_CAST(json_extract(j, '$.wind.deg') AS INTEGER) AS wind_deg,
    make_timestamp(TRY_CAST(json_extract(j, '$.dt') AS BIGINT) * 1000000) AS recorded_at
FROM (
    SELECT *,
        CASE
            WHEN body IS NULL THEN 'body is NULL'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'body is not a JSON object'
            WHEN json_type(j, '$.id') IS NULL THEN 'missing id'
            WHEN json_type(j, '$.dt') IS NULL THEN 'missing dt'
            WHEN json_type(j, '$.name') IS NULL THEN 'missing name'
            WHEN json_type(j, '$.sys.country') IS NULL THEN 'missing sys.country'
            WHEN json_type(j, '$.coord.lat') IS NULL THEN 'missing coord.lat'
            WHEN json_type(j, '$.coord.lon') IS NULL THEN 'missing coord.lon'
            WHEN json_type(j, '$.weather') IS NULL THEN 'missing weather'
            WHEN json_type(j, '$.main.temp') IS NULL THEN 'missing main.temp'
            WHEN json_type(j, '$.main.feels_like') IS NULL THEN 'missing main.feels_like'
            WHEN json_type(j, '$.main.temp_min') IS NULL THEN 'missing main.temp_min'
            WHEN json_type(j, '$.main.temp_max') IS NULL THEN 'missing main.temp_max'
            WHEN json_type(j, '$.main.pressure') IS NULL THEN 'missing main.pressure'
            WHEN json_type(j, '$.main.humidity') IS NULL THEN 'missing main.humidity'
            WHEN coalesce(json_type(j, '$.id'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
              OR coalesce(json_type(j, '$.dt'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
              OR coalesce(json_type(j, '$.sys'), 'NULL') NOT IN ('NULL', 'OBJECT')
              OR coalesce(json_type(j, '$.coord'), 'NULL') NOT IN ('NULL', 'OBJECT')
              OR coalesce(json_type(j, '$.main'), 'NULL') NOT IN ('NULL', 'OBJECT')
              OR coalesce(json_type(j, '$.wind'), 'NULL') NOT IN ('NULL', 'OBJECT')
              OR coalesce(json_type(j, '$.weather'), 'NULL') NOT IN ('NULL', 'ARRAY')
              OR coalesce(json_type(j, '$.weather[0]'), 'NULL') NOT IN ('NULL', 'OBJECT')
              OR coalesce(json_type(j, '$.coord.lat'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
              OR coalesce(json_type(j, '$.coord.lon'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
              OR coalesce(json_type(j, '$.main.temp'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
              OR coalesce(json_type(j, '$.main.feels_like'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
              OR coalesce(json_type(j, '$.main.temp_min'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
              OR coalesce(json_type(j, '$.main.temp_max'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
              OR coalesce(json_type(j, '$.wind.speed'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
              OR coalesce(json_type(j, '$.main.pressure'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
              OR coalesce(json_type(j, '$.main.humidity'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
              OR coalesce(json_type(j, '$.visibility'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
              OR coalesce(json_type(j, '$.wind.deg'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
                THEN 'a used value has the wrong type'
            WHEN json_type(j, '$.id') = 'NULL' THEN 'id is NULL'
            WHEN json_type(j, '$.dt') = 'NULL' THEN 'dt is NULL'
            WHEN json_type(j, '$.weather') = 'NULL' THEN 'weather is NULL'
            WHEN json_array_length(j, '$.weather') = 0 THEN 'weather is empty'
            WHEN json_type(j, '$.weather[0].main') IS NULL THEN 'weather[0] lacks main'
            WHEN json_type(j, '$.weather[0].description') IS NULL THEN 'weather[0] lacks description'
            WHEN json_type(j, '$.weather[0].icon') IS NULL THEN 'weather[0] lacks icon'
        END AS reason
    FROM (
        SELECT DISTINCT seq, request_key, status_code, body, fetched_at,
               CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
        FROM api_responses
    ) landed
) checked
