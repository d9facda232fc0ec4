-- uses: zone_fixes
SELECT zone_id, user_id, count(*) AS fixes, count(*) FILTER (sog > speed_limit_kn) AS speeding_fixes, max(sog) AS max_speed,
       min(produced_at) FILTER (sog > speed_limit_kn) AS first_speeding_at
FROM zone_fixes WHERE isfinite(speed_limit_kn) AND sog IS NOT NULL GROUP BY ALL
