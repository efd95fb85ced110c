-- One comma-separated id list per answer country, in list order.
SELECT json_extract_string(j, '$.sys.country') AS country,
       string_agg(CAST(json_extract(j, '$.id') AS BIGINT)::VARCHAR, ',' ORDER BY position) AS city_ids
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM lookup_responses) l
WHERE json_type(j) = 'OBJECT'
  AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
GROUP BY 1
