SELECT refreshed_at, table_name, count(*) FILTER (WHERE is_row) AS stored_rows, count(DISTINCT user_id) AS vessels,
       max(moment) AS newest_at
FROM (
    SELECT refreshed_at, table_name, user_id,
           CASE table_name WHEN 'vessel_activity' THEN date_trunc('hour', produced_at) ELSE produced_at END AS moment,
           user_id IS NOT NULL AND (table_name = 'position_reports' OR row_number() OVER (
               PARTITION BY refreshed_at, table_name, user_id, CASE table_name
                   WHEN 'stg_position_reports' THEN produced_at
                   WHEN 'vessel_activity' THEN date_trunc('hour', produced_at) END
           ) = 1) AS is_row
    FROM (
        SELECT unnest([TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-03-01 00:30:00']) AS refreshed_at, table_name
        FROM (
            SELECT unnest(['position_reports', 'stg_position_reports', 'vessel_activity', 'vessel_last_position'])
                   AS table_name
        )
    )
    LEFT JOIN (
        SELECT user_id, make_timestamp(epoch_us(produced_at)) AS produced_at, epoch_us(consumed_at) AS consumed_us
        FROM position_reports
    ) ON consumed_us <= CASE minute(refreshed_at) WHEN 0 THEN epoch_us(refreshed_at) ELSE 9223372036854775807 END
)
GROUP BY refreshed_at, table_name
