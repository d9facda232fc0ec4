-- uses: zone_fixes
SELECT zone_id, user_id, produced_at::DATE AS day, count(*) AS fixes, count(*) FILTER (navigational_status = 7) AS declared_fixes,
       coalesce(sum(seconds) FILTER (seconds <= 1800), 0) / 3600 AS fishing_hours
FROM zone_fixes LEFT JOIN vessel_registry USING (user_id)
WHERE zone_kind = 'protected' AND (navigational_status = 7 OR (vessel_type = 'fishing' AND sog BETWEEN 2 AND 5))
GROUP BY ALL
