-- uses: raw, topic_rows
SELECT *, strftime(produced_at, '%Y%m')::INTEGER AS yyyymm
FROM (SELECT * FROM raw UNION ALL SELECT * FROM topic_rows) merged
QUALIFY row_number() OVER (PARTITION BY user_id, produced_at ORDER BY merged DESC) = 1
