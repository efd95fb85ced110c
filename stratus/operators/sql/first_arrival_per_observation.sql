-- One row per (body id, observation time) with its first seq and number of copies.
SELECT city_id, recorded_at, min(seq) AS first_seq, CAST(count(*) AS BIGINT) AS copies
FROM ({classified_responses}) c
WHERE outcome = 'inserted'
GROUP BY city_id, recorded_at
