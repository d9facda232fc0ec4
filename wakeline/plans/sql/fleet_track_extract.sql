-- uses: fixes
SELECT user_id, vessel_name, row_number() OVER (PARTITION BY user_id ORDER BY produced_at) AS fix_no,
       produced_at, latitude, longitude, sog
FROM fixes JOIN vessel_registry USING (user_id)
WHERE vessel_type IN ('cargo', 'tanker') AND produced_at >= TIMESTAMP '2025-02-22' AND produced_at < TIMESTAMP '2025-03-01 00:15'
