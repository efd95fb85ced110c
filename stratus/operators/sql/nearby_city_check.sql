-- Monthly temperatures beside those of the five nearest cities within 100 km, by the haversine formula.
WITH placed AS (
    SELECT city_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
    FROM cities WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
    SELECT a.city_id, b.city_id AS neighbour_id,
           2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
                                         + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS distance
    FROM placed a JOIN placed b ON a.city_id <> b.city_id
    WHERE distance <= 100
    QUALIFY row_number() OVER (PARTITION BY a.city_id ORDER BY distance, b.city_id) <= 5
), months AS (
    SELECT city_id, CAST(date_trunc('month', recorded_at) AS DATE) AS month, avg(temperature) AS mean
    FROM weather_records WHERE temperature IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL
)
SELECT m.city_id, m.month, m.mean, count(*) AS neighbour_count, avg(n.mean) AS neighbour_temperature, m.mean - avg(n.mean)
FROM months m JOIN near ON near.city_id = m.city_id JOIN months n ON n.city_id = neighbour_id AND n.month = m.month
GROUP BY m.city_id, m.month, m.mean
