-- uses: fixes
WITH places AS (
    SELECT * FROM fixes WHERE produced_at >= TIMESTAMP '2025-02-28 23:30' QUALIFY produced_at = max(produced_at) OVER (PARTITION BY user_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY distance_m, neighbour_id)::INTEGER AS place, neighbour_id, distance_m
FROM (
    SELECT a.user_id, b.user_id AS neighbour_id, 2 * 6371000 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_m
    FROM places a JOIN places b ON a.user_id <> b.user_id
)
WHERE distance_m <= 50000 QUALIFY place <= 3
