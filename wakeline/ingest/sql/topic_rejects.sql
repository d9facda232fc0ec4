-- uses: topic_verdicts
SELECT topic_partition, record_offset, consumed_at, reason, coalesce(absent, faulty) AS field_name
FROM topic_verdicts WHERE reason IS NOT NULL
