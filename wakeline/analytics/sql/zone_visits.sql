-- uses: zone_fixes
SELECT user_id, zone_id, zone_kind, min(produced_at) AS entered_at, max(produced_at) AS left_at, count(*) AS fixes
FROM (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY user_id, zone_id ORDER BY produced_at) AS visit_no
    FROM (
        SELECT *, previous_at = lag(produced_at) OVER (PARTITION BY user_id, zone_id ORDER BY produced_at)
                  AND produced_at <= previous_at + INTERVAL 30 MINUTE AS continues
        FROM zone_fixes
    )
)
GROUP BY user_id, zone_id, zone_kind, visit_no
