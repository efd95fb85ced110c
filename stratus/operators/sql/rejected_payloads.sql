-- HTTP-successful responses whose body cannot be stored, with the first problem found.
SELECT seq, request_key, body, reason
FROM ({classified_responses}) c
WHERE outcome = 'rejected'
