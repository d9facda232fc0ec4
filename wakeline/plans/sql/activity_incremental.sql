-- uses: cleaned
SELECT user_id, date_trunc('hour', produced_at) AS hour, count(*) AS messages_count, avg(sog) AS avg_speed,
       min(sog) AS min_speed, max(sog) AS max_speed, hour + INTERVAL 1 HOUR <= as_of AS is_complete
FROM (
    SELECT * FROM cleaned JOIN (VALUES
        (TIMESTAMP '2025-02-28 22:45', TIMESTAMP '2025-02-28 22:45', TIMESTAMP '-infinity'),
        (TIMESTAMP '2025-03-01 00:15', TIMESTAMP '2025-03-01 00:15', TIMESTAMP '2025-02-28 23:00'),
        (TIMESTAMP '2025-03-01 00:30', TIMESTAMP 'infinity', TIMESTAMP '2025-02-28 23:00')) refreshes(as_of, until, since)
      ON consumed_at <= until AND produced_at >= since
    QUALIFY version_no = min(version_no) OVER (PARTITION BY as_of, user_id, produced_at)
)
GROUP BY user_id, hour, as_of
QUALIFY as_of = max(as_of) OVER (PARTITION BY user_id, hour)
