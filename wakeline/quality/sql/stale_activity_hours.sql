-- uses: raw, runs
WITH arrivals AS (
    SELECT date_trunc('hour', produced_at) AS hour, min(consumed_at) AS arrived_at FROM raw GROUP BY user_id, produced_at
),
last_runs AS (
    SELECT hour, run_id, started_at
    FROM (SELECT DISTINCT hour FROM arrivals) JOIN runs ON started_at >= hour AND started_at < hour + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT hour, count(*) AS reports, run_id, count(*) FILTER (arrived_at <= started_at) AS counted,
       CASE WHEN run_id IS NULL THEN 'missing' WHEN started_at < hour + INTERVAL 1 HOUR THEN 'open'
            WHEN counted < count(*) THEN 'short' ELSE 'whole' END AS hour_state
FROM arrivals LEFT JOIN last_runs USING (hour) GROUP BY hour, run_id, started_at
