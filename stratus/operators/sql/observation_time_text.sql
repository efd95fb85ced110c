-- Observation time of each valid response as UTC wall time and in both text forms.
SELECT seq, recorded_at,
       strftime(recorded_at, '%Y-%m-%dT%H:%M:%S+00:00') AS iso_text,
       strftime(recorded_at, '%Y-%m-%d %H:%M:%S') AS plain_text
FROM ({classified_responses}) c
WHERE outcome = 'inserted'
