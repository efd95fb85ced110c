-- Positions whose answer carries no usable id, with the answer as received.
SELECT position, query_name, status_code, body
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM lookup_responses) l
WHERE NOT coalesce(json_type(j) = 'OBJECT'
                   AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT'), false)
