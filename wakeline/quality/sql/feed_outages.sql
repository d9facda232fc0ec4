-- uses: raw
SELECT lag(produced_at) OVER (ORDER BY produced_at) AS silent_from, produced_at AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM raw QUALIFY silent_seconds > 300
