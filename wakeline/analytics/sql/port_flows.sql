-- uses: voyages
SELECT from_port_id, to_port_id, count(*) AS voyages, count(DISTINCT user_id) AS vessels,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds
FROM voyages WHERE seconds <= 86400 GROUP BY from_port_id, to_port_id
