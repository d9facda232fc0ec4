-- uses: seen, status_labels
SELECT * EXCLUDE (run_no) FROM (
    SELECT run_no, date_trunc('hour', produced_at) AS hour, coalesce(label, 'Not defined') AS navigational_status,
           count(DISTINCT user_id) AS vessels, count(*) AS reports, avg(sog) AS avg_speed
    FROM seen LEFT JOIN status_labels ON code = seen.navigational_status
    WHERE produced_at >= coalesce(
        (SELECT date_trunc('hour', max(produced_at)) FROM seen earlier WHERE earlier.run_no < seen.run_no), TIMESTAMP '-infinity')
    GROUP BY 1, 2, 3
)
QUALIFY run_no = max(run_no) OVER (PARTITION BY hour, navigational_status)
