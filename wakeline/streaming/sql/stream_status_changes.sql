-- uses: raw
SELECT user_id, produced_at AS changed_at, lag(navigational_status) OVER (PARTITION BY user_id ORDER BY produced_at) AS old_status,
       navigational_status AS new_status, navigational_status IN (2, 6, 14) AS distress
FROM (
    SELECT *, max(produced_at) OVER (
        PARTITION BY user_id ORDER BY consumed_at, produced_at, navigational_status ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM raw
)
WHERE newest IS NULL OR produced_at > newest
QUALIFY old_status <> new_status
