-- Record ids continue the stored maximum in seq order among valid responses.
WITH obs AS (SELECT * FROM ({classified_responses}) c WHERE outcome = 'inserted')
SELECT seq, (SELECT coalesce(max(record_id), 0) FROM weather_records)
            + row_number() OVER (ORDER BY seq) AS record_id
FROM obs
