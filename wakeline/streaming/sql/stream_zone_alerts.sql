-- uses: topic_rows, zone_edges
SELECT zone_id, user_id, date_trunc('hour', produced_at) AS hour, min(consumed_at) AS alerted_at
FROM (
    SELECT zone_id, user_id, produced_at, consumed_at, latitude, longitude
    FROM (SELECT DISTINCT user_id, produced_at, consumed_at, latitude, longitude FROM topic_rows WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
    JOIN zone_edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE zone_kind = 'protected' AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
GROUP BY ALL
