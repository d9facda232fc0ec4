-- uses: report_fields, feed_documents
SELECT *, (document ->> 'MessageType') = 'PositionReport' AS is_report,
       CASE WHEN document IS NULL THEN 'malformed' WHEN (document ->> 'MessageType') IS NULL THEN 'no_type'
            WHEN is_report AND absent THEN 'incomplete' WHEN is_report AND faulty THEN 'bad_value' END AS reason
FROM feed_documents LEFT JOIN (
    SELECT document, bool_or(coalesce(found, 'NULL') = 'NULL') AS absent,
           bool_or(CASE kind
               WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               WHEN 'boolean' THEN found = 'BOOLEAN'
               ELSE found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS HUGEINT) BETWEEN low AND high END IS NOT TRUE) AS faulty
    FROM (
        SELECT *, '$.Message.PositionReport.' || feed_key AS path, json_type(document, path) AS found, document ->> path AS text
        FROM (SELECT DISTINCT document FROM feed_documents), report_fields WHERE feed_key IS NOT NULL
    )
    GROUP BY document
) USING (document)
