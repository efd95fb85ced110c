-- Unbroken runs of responses of one key that could not be stored, and the recovery after each.
WITH polls AS (
    SELECT seq, request_key, fetched_at, outcome = 'inserted' AS valid,
           lag(outcome = 'inserted', 1, true) OVER w AS valid_before,
           min(CASE WHEN outcome = 'inserted' THEN seq END)
               OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovery
    FROM ({classified_responses}) c
    WINDOW w AS (PARTITION BY request_key ORDER BY seq)
)
SELECT s.request_key, s.seq AS first_seq, max(p.seq) AS last_seq, count(*) AS poll_count,
       s.fetched_at AS started_at, r.fetched_at AS recovered_at
FROM polls s
JOIN polls p ON p.request_key = s.request_key AND NOT p.valid AND p.seq >= s.seq
            AND (s.recovery IS NULL OR p.seq < s.recovery)
LEFT JOIN polls r ON r.seq = s.recovery
WHERE NOT s.valid AND s.valid_before
GROUP BY ALL
