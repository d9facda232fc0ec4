-- uses: port_fixes
SELECT user_id, port_id, min(produced_at) AS arrived_at, max(produced_at) AS departed_at, count(*) AS fixes,
       bool_or(navigational_status = 5) AS moored
FROM (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY produced_at) AS stay_no
    FROM (
        SELECT *, port_id = lag(port_id) OVER track AND produced_at <= lag(produced_at) OVER track + INTERVAL 30 MINUTE AS continues
        FROM port_fixes WINDOW track AS (PARTITION BY user_id ORDER BY produced_at)
    )
)
WHERE port_id IS NOT NULL
GROUP BY user_id, port_id, stay_no
HAVING max(produced_at) >= min(produced_at) + INTERVAL 10 MINUTE
