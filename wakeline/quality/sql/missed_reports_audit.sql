-- uses: raw, runs
WITH marks AS (
    SELECT run_id, started_at,
           max(newest) OVER (ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_at
    FROM runs ASOF LEFT JOIN (SELECT DISTINCT consumed_at, max(produced_at) OVER (ORDER BY consumed_at) AS newest FROM raw)
      ON started_at >= consumed_at
    QUALIFY run_id = min(run_id) OVER (PARTITION BY started_at)
)
SELECT user_id, produced_at, first_consumed_at, run_id, mark_at
FROM (SELECT user_id, produced_at, min(consumed_at) AS first_consumed_at FROM raw GROUP BY ALL)
ASOF JOIN marks ON first_consumed_at <= started_at
WHERE produced_at < mark_at
