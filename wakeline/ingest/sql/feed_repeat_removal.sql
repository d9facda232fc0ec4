-- uses: reports
SELECT user_id, min(produced_at) AS produced_at, latitude, longitude, count(*) - 1 AS repeats
FROM (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY content ORDER BY produced_at) AS burst_no
    FROM (
        SELECT *, produced_at <= lag(produced_at) OVER (PARTITION BY content ORDER BY produced_at) + INTERVAL 2 SECOND AS continues
        FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (produced_at, consumed_at))) AS content FROM reports)
    )
)
GROUP BY content, burst_no, user_id, latitude, longitude
