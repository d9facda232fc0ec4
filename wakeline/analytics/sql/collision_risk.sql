-- uses: fixes
WITH last_fixes AS (
    SELECT user_id, latitude, longitude, time_bucket(INTERVAL 10 MINUTE, produced_at) + INTERVAL 10 MINUTE AS slot_end,
           (epoch_us(slot_end) - epoch_us(produced_at)) / 1e6 AS age,
           sog::DOUBLE * 1852 / 3600 * cos(radians(cog::DOUBLE)) AS northward, sog::DOUBLE * 1852 / 3600 * sin(radians(cog::DOUBLE)) AS eastward
    FROM fixes WHERE sog >= 2 AND cog < 360
    QUALIFY produced_at = max(produced_at) OVER (PARTITION BY user_id, slot_end)
),
pairs AS (
    SELECT slot_end, a.user_id AS user_a, b.user_id AS user_b, b.longitude - a.longitude AS turn,
           6371000 * radians(b.latitude - a.latitude) + b.northward * b.age - a.northward * a.age AS y,
           6371000 * radians(CASE WHEN abs(turn) > 180 THEN turn - sign(turn) * 360 ELSE turn END) * cos(radians(a.latitude))
               + b.eastward * b.age - a.eastward * a.age AS x,
           b.northward - a.northward AS dy, b.eastward - a.eastward AS dx,
           CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE least(greatest(-(x * dx + y * dy) / (dx * dx + dy * dy), 0), 900) END AS moment
    FROM last_fixes a JOIN last_fixes b USING (slot_end)
    WHERE a.user_id < b.user_id AND 2 * 6371000 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 3000
)
SELECT slot_end, user_a, user_b, sqrt((x + dx * moment) ^ 2 + (y + dy * moment) ^ 2) AS closest_m, moment AS closest_in_s
FROM pairs WHERE closest_m < 500
