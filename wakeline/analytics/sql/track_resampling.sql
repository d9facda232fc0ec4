-- uses: steps
SELECT user_id, produced_at AS tick_at, latitude, longitude, false AS interpolated
FROM fixes WHERE epoch_us(produced_at) % 300000000 = 0
UNION ALL
SELECT user_id, tick_at, latitude + (next_latitude - latitude) * share,
       CASE WHEN abs(east) > 180 THEN east - sign(east) * 360 ELSE east END, true
FROM (
    SELECT *, (epoch_us(tick_at) - epoch_us(produced_at)) / 1e6 / seconds AS share, next_longitude - longitude AS turn,
           longitude + share * CASE WHEN abs(turn) > 180 THEN turn - sign(turn) * 360 ELSE turn END AS east
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, produced_at) + INTERVAL 5 MINUTE, next_at, INTERVAL 5 MINUTE)) AS tick_at
        FROM steps WHERE seconds <= 1800
    )
)
