-- uses: raw
SELECT time_bucket(INTERVAL 15 MINUTE, produced_at) - to_minutes(back) AS window_start, floor(latitude)::INTEGER AS cell_y,
       floor(longitude)::INTEGER AS cell_x, count(DISTINCT user_id) AS vessels, count(DISTINCT (user_id, produced_at)) AS reports
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM raw)
WHERE consumed_at <= produced_at + INTERVAL 1 HOUR AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
