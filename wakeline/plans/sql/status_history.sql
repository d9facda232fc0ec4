-- uses: reports, runs, status_labels
SELECT run_id, coalesce(label, 'Not defined') AS navigational_status, count(*) AS vessel_cnt
FROM (
    SELECT run_id, user_id, arg_max(navigational_status, produced_at) AS status
    FROM runs JOIN reports ON produced_at BETWEEN started_at - INTERVAL 1 HOUR AND started_at GROUP BY ALL
) LEFT JOIN status_labels ON code = status
GROUP BY ALL
