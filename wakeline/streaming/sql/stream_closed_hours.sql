-- uses: cleaned
WITH timely AS (
    SELECT * FROM cleaned
    WHERE consumed_at BETWEEN produced_at - INTERVAL 5 MINUTE AND produced_at + INTERVAL 1 HOUR
    QUALIFY version_no = min(version_no) OVER (PARTITION BY user_id, produced_at)
)
SELECT user_id, date_trunc('hour', produced_at) AS hour, count(*) AS messages_count,
       avg(sog) AS avg_speed, min(sog) AS min_speed, max(sog) AS max_speed
FROM timely
WHERE date_trunc('hour', produced_at) + INTERVAL 1 HOUR <= (SELECT max(produced_at) - INTERVAL 65 MINUTE FROM timely)
GROUP BY ALL
