-- Valid observations per (country, main condition).
SELECT country, main, CAST(count(*) AS BIGINT) AS observation_count
FROM ({classified_responses}) c
WHERE outcome = 'inserted'
GROUP BY country, main
