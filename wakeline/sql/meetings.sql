-- uses: fixes
SELECT a.user_id AS user_a, b.user_id AS user_b, least(a.produced_at, b.produced_at) AS met_at,
       2 * 6371000 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS metres
FROM fixes a JOIN fixes b ON b.produced_at BETWEEN a.produced_at - INTERVAL 60 SECOND AND a.produced_at + INTERVAL 60 SECOND
WHERE a.user_id < b.user_id AND a.sog >= 2 AND b.sog >= 2 AND metres <= 500
