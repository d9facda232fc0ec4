-- uses: feed_reports
SELECT * EXCLUDE (received_at), strftime(received_at, '%Y-%m-%d %H:%M:%S.%f') AS produced_at FROM feed_reports
