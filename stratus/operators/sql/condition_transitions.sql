-- Changes of the main condition between neighbouring observations of each city.
WITH observed AS (
    SELECT r.city_id, c.city_name, c.country, r.recorded_at, w.main
    FROM weather_records r JOIN cities c USING (city_id) JOIN weather_conditions w USING (condition_id)
    WHERE r.recorded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.city_id, r.recorded_at ORDER BY r.record_id) = 1
), steps AS (
    SELECT *, row_number() OVER w > 1 AND main IS DISTINCT FROM lag(main) OVER w AS changed
    FROM observed WINDOW w AS (PARTITION BY city_id ORDER BY recorded_at)
)
SELECT city_id, city_name, country, count(*) AS observation_count, count_if(changed) AS transition_count,
       100.0::DOUBLE * count_if(changed) / nullif(count(*) - 1, 0) AS transition_percentage
FROM steps GROUP BY city_id, city_name, country
