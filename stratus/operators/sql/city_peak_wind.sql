-- Peak wind speed and number of valid observations per body id.
SELECT city_id, max(wind_speed) AS max_wind_speed, CAST(count(*) AS BIGINT) AS observation_count
FROM ({classified_responses}) c
WHERE outcome = 'inserted'
GROUP BY city_id
