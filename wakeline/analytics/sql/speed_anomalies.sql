-- uses: fixes
WITH speeds AS (
    SELECT user_id, produced_at, sog, floor(latitude * 64) AS y, floor(longitude * 64) AS x FROM fixes WHERE sog IS NOT NULL
),
norms AS (
    SELECT own.user_id, y, x, count(*) AS peers, avg(sog) AS usual_speed, greatest(stddev_pop(sog), 0.5) AS spread
    FROM (SELECT DISTINCT user_id, y, x FROM speeds) own JOIN speeds USING (y, x)
    WHERE own.user_id <> speeds.user_id GROUP BY own.user_id, y, x
)
SELECT user_id, produced_at, sog, peers, usual_speed, spread, (sog - usual_speed) / spread AS z_score
FROM speeds JOIN norms USING (user_id, y, x) WHERE peers >= 20 AND abs(z_score) > 3
