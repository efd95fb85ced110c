-- Stretches of more than seven days without a valid response of a city, over both landings.
WITH api_responses AS (
    SELECT * FROM main.api_responses
    UNION ALL
    SELECT * FROM later_responses WHERE seq NOT IN (SELECT seq FROM main.api_responses)
), valid AS (
    SELECT city_id, fetched_at AS silent_since, lead(fetched_at) OVER (PARTITION BY city_id ORDER BY fetched_at) AS resumed_at
    FROM ({classified_responses}) c WHERE outcome = 'inserted'
)
SELECT * FROM valid
WHERE coalesce(resumed_at, (SELECT max(fetched_at) FROM api_responses)) > silent_since + INTERVAL 7 DAY
