-- One row per request sequence; repeated deliveries are identical rows.
SELECT DISTINCT seq, request_key, status_code, body, fetched_at
FROM api_responses
