-- uses: report_fields, topic_documents
SELECT *, CASE WHEN document IS NULL THEN 'malformed' WHEN absent IS NOT NULL THEN 'incomplete'
               WHEN faulty IS NOT NULL THEN 'bad_value' END AS reason
FROM topic_documents LEFT JOIN (
    SELECT document, arg_min(field_name, place) FILTER (coalesce(found, 'NULL') = 'NULL') AS absent,
           arg_min(field_name, place) FILTER (CASE kind
               WHEN 'integer' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS HUGEINT) BETWEEN low AND high
               WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               WHEN 'boolean' THEN found = 'BOOLEAN'
               WHEN 'id' THEN found = 'VARCHAR'
               ELSE strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S.%f'), '%Y-%m-%d %H:%M:%S.%f') = text END IS NOT TRUE) AS faulty
    FROM (
        SELECT *, json_type(document, '$.' || field_name) AS found, document ->> ('$.' || field_name) AS text
        FROM (SELECT DISTINCT document FROM topic_documents), report_fields
    )
    GROUP BY document
) USING (document)
