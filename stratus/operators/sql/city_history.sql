-- Every name and country of each city with its validity, and the records within it.
WITH seen AS (
    SELECT city_id, city_name, country, NULL::TIMESTAMP AS since FROM cities
    UNION ALL
    SELECT city_id, city_name, country, recorded_at FROM ({classified_responses}) c WHERE outcome = 'inserted'
    QUALIFY row_number() OVER (PARTITION BY city_id, recorded_at ORDER BY seq DESC) = 1
), changed AS (
    SELECT *, row_number() OVER w = 1 OR city_name IS DISTINCT FROM lag(city_name) OVER w
              OR country IS DISTINCT FROM lag(country) OVER w AS new
    FROM seen WINDOW w AS (PARTITION BY city_id ORDER BY since NULLS FIRST)
), versions AS (
    SELECT city_id, row_number() OVER w AS version, city_name, country, since AS valid_from, lead(since) OVER w AS valid_to
    FROM changed WHERE new WINDOW w AS (PARTITION BY city_id ORDER BY since NULLS FIRST)
)
SELECT v.*, (SELECT count(*) FROM weather_records r
             WHERE r.city_id = v.city_id AND r.recorded_at IS NOT NULL
               AND (v.valid_from IS NULL OR r.recorded_at >= v.valid_from)
               AND (v.valid_to IS NULL OR r.recorded_at < v.valid_to)) AS record_count
FROM versions v
