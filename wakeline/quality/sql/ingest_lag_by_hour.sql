-- uses: staged
SELECT hour, count(*) AS reports, count(*) FILTER (lag_ms >= 1000) AS slow_reports, count(*) FILTER (lag_ms < 0) AS negative_reports,
       min(lag_ms) AS min_ms, min(lag_ms) FILTER (place * 100 >= 50 * total) AS p50_ms,
       min(lag_ms) FILTER (place * 100 >= 95 * total) AS p95_ms, min(lag_ms) FILTER (place * 100 >= 99 * total) AS p99_ms,
       max(lag_ms) AS max_ms, avg(lag_ms) AS avg_ms
FROM (
    SELECT date_trunc('hour', produced_at) AS hour, lag_ms, row_number() OVER (PARTITION BY hour ORDER BY lag_ms) AS place,
           count(*) OVER (PARTITION BY hour) AS total
    FROM staged
)
GROUP BY hour
