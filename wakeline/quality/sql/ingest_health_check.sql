-- uses: raw
SELECT count(*) AS stored_rows, count(DISTINCT (user_id, produced_at)) AS reports, count(DISTINCT user_id) AS vessels,
       max(produced_at) AS high_water_mark, max(consumed_at) AS last_consumed_at
FROM raw
