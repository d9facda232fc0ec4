-- Each feed message with its payload as a JSON object, or null if it isn't one.
SELECT make_timestamp(epoch_us(received_at)) AS received_at, payload,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS document
FROM feed_messages
