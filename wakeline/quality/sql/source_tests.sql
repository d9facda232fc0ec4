-- uses: bad_codes
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'not_null' AS test_name, column_name, nulls AS failures, nulls AS failing_rows
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    UNION ALL
    SELECT 'accepted_values', column_name, count(DISTINCT bad_value), count(bad_value)
    FROM (SELECT unnest(['message_id', 'navigational_status', 'special_manoeuvre_indicator']) AS column_name)
    LEFT JOIN bad_codes USING (column_name) GROUP BY column_name
)
