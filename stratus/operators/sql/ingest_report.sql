-- One outcome line per request.
SELECT seq, request_key, outcome, status_code,
       CASE WHEN outcome = 'inserted' THEN city_name END AS city_name,
       reason
FROM ({classified_responses}) c
