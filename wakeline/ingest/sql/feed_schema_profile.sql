-- uses: report_fields, feed_documents
WITH RECURSIVE profiled AS MATERIALIZED (
    SELECT row_number() OVER () AS message_no, received_at, document::JSON AS document,
           CASE WHEN json_type(document, '$.MessageType') = 'VARCHAR' THEN document ->> 'MessageType' ELSE '' END AS message_type
    FROM feed_documents WHERE document IS NOT NULL
),
nodes AS (
    SELECT message_no, NULL::VARCHAR AS key_path, document AS node FROM profiled
    UNION ALL
    SELECT message_no, CASE WHEN name IS NULL THEN key_path || '[]' ELSE concat_ws('.', key_path, name) END, child
    FROM (
        SELECT message_no, key_path, unnest(json_keys(node)) AS name,
               unnest(CASE json_type(node) WHEN 'OBJECT' THEN json_extract(node, '$.*') ELSE json_extract(node, '$[*]') END) AS child
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
)
SELECT message_type, key_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
       count(DISTINCT message_no) AS messages, any_value(type_messages) AS type_messages,
       min(received_at) AS first_at, max(received_at) AS last_at,
       key_path IN (SELECT 'Message.PositionReport.' || feed_key FROM report_fields WHERE feed_key IS NOT NULL) AS is_report_field
FROM nodes JOIN (SELECT *, count(*) OVER (PARTITION BY message_type) AS type_messages FROM profiled) USING (message_no)
WHERE key_path IS NOT NULL
GROUP BY 1, 2, 3
