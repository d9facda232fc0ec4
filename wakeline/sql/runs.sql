-- The refreshes that succeeded.
SELECT run_id, make_timestamp(epoch_us(started_at)) AS started_at FROM refresh_runs WHERE succeeded
