-- uses: calls, steps
SELECT c.user_id, arrived_at, port_id, coalesce(sum(seconds), 0) AS wait_seconds
FROM (SELECT *, lag(departed_at, 1, TIMESTAMP '-infinity') OVER (PARTITION BY user_id ORDER BY arrived_at) AS left_at FROM calls) c
LEFT JOIN (SELECT * FROM steps WHERE navigational_status = 1 AND seconds <= 1800) s
  ON s.user_id = c.user_id AND produced_at < arrived_at AND produced_at >= arrived_at - INTERVAL 24 HOUR AND produced_at > left_at
GROUP BY ALL
