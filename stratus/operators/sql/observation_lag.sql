-- Per city: valid answers and how many seconds after the observation they landed
-- (whole seconds, truncated); late means more than an hour.
WITH lagged AS (
    SELECT city_id,
           CAST(trunc((epoch_us(fetched_at) - epoch_us(recorded_at)) / 1000000.0) AS BIGINT) AS lag
    FROM ({classified_responses}) c
    WHERE outcome = 'inserted'
)
SELECT city_id, count(*) AS responses, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS late_responses
FROM lagged
GROUP BY city_id
