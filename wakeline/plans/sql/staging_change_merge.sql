-- uses: seen
SELECT run_no, user_id, produced_at, CASE WHEN previous_consumed_at IS NULL THEN 'insert' ELSE 'update' END AS action,
       consumed_at, previous_consumed_at, sog
FROM (SELECT *, lag(consumed_at) OVER (PARTITION BY user_id, produced_at ORDER BY run_no) AS previous_consumed_at FROM seen)
WHERE consumed_at IS DISTINCT FROM previous_consumed_at
