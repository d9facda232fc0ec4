-- uses: report_fields, topic_verdicts
SELECT date_trunc('hour', consumed_at) AS hour, test_name, column_name, count(*) AS checked_rows,
       count(*) FILTER (fails) AS failing_rows, count(*) FILTER (fails AND reason IS NULL) AS stored_failing_rows
FROM (
    SELECT *, json_type(document, '$.' || column_name) AS found, document ->> ('$.' || column_name) AS sent,
           CASE WHEN column_name = 'consumed_at' THEN consumed_at IS NULL
                WHEN test_name = 'not_null' THEN coalesce(found, 'NULL') = 'NULL'
                ELSE found != 'VARCHAR' AND regexp_full_match(sent, '-?[0-9]+') AND try_cast(sent AS DOUBLE) NOT BETWEEN low AND high
           END AS fails
    FROM topic_verdicts, (
        SELECT 'not_null' AS test_name, field_name AS column_name, NULL AS low, NULL AS high FROM report_fields
        UNION ALL VALUES ('not_null', 'consumed_at', NULL, NULL), ('accepted_values', 'message_id', 1, 3),
            ('accepted_values', 'navigational_status', 0, 15), ('accepted_values', 'special_manoeuvre_indicator', 0, 2)
    )
    WHERE document IS NOT NULL
)
GROUP BY ALL
