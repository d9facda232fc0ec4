-- uses: steps
SELECT user_id, produced_at AS lost_at, next_at AS found_at, latitude, longitude, seconds AS gap_seconds, metres AS distance_m
FROM steps WHERE seconds > 900 AND seconds <= 21600 AND sog >= 2
