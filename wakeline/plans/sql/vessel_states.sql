-- uses: seen, status_labels
SELECT * EXCLUDE (run_no), lead(valid_from) OVER (PARTITION BY user_id ORDER BY run_no) AS valid_to FROM (
    SELECT * FROM (
        SELECT run_no, user_id, coalesce(label, 'Not defined') AS navigational_status,
               CASE WHEN sog < 0.5 THEN 'stopped' WHEN sog < 5 THEN 'slow' WHEN sog >= 5 THEN 'under way' END AS motion,
               last_seen_at >= valid_from - INTERVAL 1 HOUR AS in_coverage, valid_from
        FROM (
            SELECT run_no, user_id, arg_max(navigational_status, produced_at) AS status, arg_max(sog, produced_at) AS sog,
                   max(produced_at) AS last_seen_at, TIMESTAMP '2025-03-01' + to_minutes(15 * (run_no - 1)) AS valid_from
            FROM seen GROUP BY run_no, user_id
        ) LEFT JOIN status_labels ON code = status
    )
    QUALIFY (navigational_status, motion, in_coverage) IS DISTINCT FROM
            lag((navigational_status, motion, in_coverage)) OVER (PARTITION BY user_id ORDER BY run_no)
)
