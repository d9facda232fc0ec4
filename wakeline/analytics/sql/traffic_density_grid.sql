-- uses: fixes
SELECT strftime(produced_at, '%Y%m')::INTEGER AS yyyymm, floor(latitude * 64)::INTEGER AS cell_y, floor(longitude * 64)::INTEGER AS cell_x,
       count(*) AS fixes, count(DISTINCT user_id) AS vessels,
       count(DISTINCT (user_id, date_trunc('hour', produced_at))) AS vessel_hours, avg(sog) AS avg_speed
FROM fixes GROUP BY ALL
