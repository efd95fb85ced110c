-- Newest valid observation per body id: greatest observation time, then highest seq.
WITH obs AS (SELECT * FROM ({classified_responses}) c WHERE outcome = 'inserted')
SELECT city_id, city_name, wind_speed, temperature, humidity, main, recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY recorded_at DESC, seq DESC) AS rn
      FROM obs) o
WHERE rn = 1
