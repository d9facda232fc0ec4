-- uses: raw
WITH used AS (
    SELECT DISTINCT user_id, produced_at, latitude, longitude FROM raw
    WHERE consumed_at <= produced_at + INTERVAL 10 MINUTE AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND sog >= 2 AND sog <> 102.3::FLOAT
)
SELECT a.user_id AS user_a, b.user_id AS user_b, a.produced_at AS produced_a, b.produced_at AS produced_b,
       min(2 * 6371000 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2)))) AS distance_m
FROM used a JOIN used b ON b.produced_at BETWEEN a.produced_at - INTERVAL 60 SECOND AND a.produced_at + INTERVAL 60 SECOND
WHERE a.user_id < b.user_id
GROUP BY ALL HAVING distance_m <= 300
