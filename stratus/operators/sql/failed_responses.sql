-- Responses whose status is anything but 200, NULL included; one per seq.
SELECT DISTINCT seq, request_key, status_code, body
FROM api_responses
WHERE status_code IS DISTINCT FROM 200
