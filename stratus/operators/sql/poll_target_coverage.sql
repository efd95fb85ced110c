-- Landed and valid responses per poll-list entry, matched on the id's decimal text.
SELECT p.position, p.city_id,
       CAST(count(c.seq) AS BIGINT) AS responses,
       CAST(count(CASE WHEN c.outcome = 'inserted' THEN 1 END) AS BIGINT) AS valid_responses
FROM poll_targets p
LEFT JOIN ({classified_responses}) c ON c.request_key = CAST(p.city_id AS VARCHAR)
GROUP BY p.position, p.city_id
