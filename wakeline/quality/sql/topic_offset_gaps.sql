SELECT topic_partition, lag(record_offset) OVER (PARTITION BY topic_partition ORDER BY record_offset) + 1 AS first_missing,
       record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_records
FROM topic_records QUALIFY missing_records > 0
