-- Each topic record with its payload as a JSON object, or null if it isn't one.
SELECT topic_partition, record_offset, make_timestamp(epoch_us(consumed_at)) AS consumed_at, payload,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS document
FROM topic_records
