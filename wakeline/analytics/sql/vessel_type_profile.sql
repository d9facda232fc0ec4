-- uses: staged
SELECT kind AS vessel_type, count(DISTINCT listed_id) AS listed, count(DISTINCT heard_id) AS heard, count(heard_id) AS reports,
       avg(moving::INTEGER) AS moving_share, min(sog) FILTER (moving AND place * 100 >= 50 * total) AS median_speed,
       min(sog) FILTER (moving AND place * 100 >= 95 * total) AS p95_speed
FROM (
    SELECT coalesce(vessel_type, 'unknown') AS kind, r.user_id AS listed_id, s.user_id AS heard_id, sog, sog >= 0.5 AS moving,
           row_number() OVER (PARTITION BY kind, moving ORDER BY sog) AS place, count(*) OVER (PARTITION BY kind, moving) AS total
    FROM staged s FULL JOIN vessel_registry r ON s.user_id = r.user_id
)
GROUP BY kind
