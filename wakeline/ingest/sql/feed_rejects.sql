-- uses: feed_verdicts
SELECT received_at, payload, reason FROM feed_verdicts WHERE reason IS NOT NULL
