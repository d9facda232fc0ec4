-- uses: steps, zone_edges
-- Each fix, once for every zone whose ring a ray to its east crosses an odd number of times.
SELECT zone_id, zone_kind, speed_limit_kn, user_id, produced_at, previous_at, seconds, sog, navigational_status
FROM steps JOIN zone_edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
WHERE longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
GROUP BY ALL HAVING count(*) % 2 = 1
