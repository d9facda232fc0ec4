-- The raw history, with its times as plain UTC.
SELECT * REPLACE (make_timestamp(epoch_us(produced_at)) AS produced_at, make_timestamp(epoch_us(consumed_at)) AS consumed_at)
FROM position_reports
