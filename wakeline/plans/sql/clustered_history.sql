-- uses: raw
SELECT strftime(produced_at, '%Y%m')::INTEGER AS yyyymm, user_id, count(*) AS stored_rows,
       min(produced_at) AS first_at, max(produced_at) AS last_at
FROM raw GROUP BY ALL
