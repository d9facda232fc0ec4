-- uses: steps
SELECT user_id, track_no, min(produced_at) AS started_at, max(produced_at) AS ended_at, count(*) AS fixes,
       coalesce(sum(metres) FILTER (seconds <= 1800), 0) AS distance_m,
       sum(sog::DOUBLE * seconds) FILTER (seconds <= 1800) / sum(seconds) FILTER (seconds <= 1800 AND sog IS NOT NULL) AS timed_speed_kn
FROM (
    SELECT *, count_if((produced_at <= previous_at + INTERVAL 30 MINUTE) IS NOT TRUE)
                  OVER (PARTITION BY user_id ORDER BY produced_at)::BIGINT AS track_no
    FROM steps
)
GROUP BY user_id, track_no
