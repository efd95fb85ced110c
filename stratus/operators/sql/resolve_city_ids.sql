-- Positions whose answer is a JSON object with a non-null integer top-level id.
SELECT position, query_name, CAST(json_extract(j, '$.id') AS BIGINT) AS city_id
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM lookup_responses) l
WHERE json_type(j) = 'OBJECT'
  AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
