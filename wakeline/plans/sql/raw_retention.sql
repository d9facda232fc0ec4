-- uses: raw
SELECT strftime(produced_at, '%Y%m')::INTEGER AS yyyymm, count(*) AS rows_before, count(*) FILTER (kept) AS rows_kept,
       min(produced_at) FILTER (kept) AS oldest_kept
FROM (SELECT produced_at, produced_at::DATE + INTERVAL 1 YEAR > TIMESTAMP '2025-02-28 12:00' AS kept FROM raw)
GROUP BY ALL
