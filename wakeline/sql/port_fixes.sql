-- uses: fixes
-- Each fix with the nearest port that reaches it, if any.
SELECT fixes.*, port_id
FROM fixes LEFT JOIN (
    SELECT user_id, produced_at, first(port_id ORDER BY metres, port_id) AS port_id
    FROM (
        SELECT user_id, produced_at, port_id, radius_m,
               2 * 6371000 * asin(least(1, sqrt(sin(radians(p.latitude - f.latitude) / 2) ^ 2
                   + cos(radians(f.latitude)) * cos(radians(p.latitude)) * sin(radians(p.longitude - f.longitude) / 2) ^ 2))) AS metres
        FROM fixes f JOIN ports p ON f.latitude BETWEEN p.latitude - radius_m / 1e5 AND p.latitude + radius_m / 1e5
    )
    WHERE metres <= radius_m GROUP BY ALL
) USING (user_id, produced_at)
