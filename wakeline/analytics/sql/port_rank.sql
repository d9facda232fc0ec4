-- uses: voyages
WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_port_id, to_port_id, count(*) / sum(count(*)) OVER (PARTITION BY from_port_id) AS share
    FROM voyages GROUP BY from_port_id, to_port_id
),
rounds(round_no, port_id, score) AS (
    SELECT 0, port_id, 1 / count(*) OVER () FROM ports
    UNION ALL
    SELECT round_no + 1, port_id, 0.85 * coalesce(received, 0)
           + (0.15 + 0.85 * sum(CASE WHEN port_id IN (SELECT from_port_id FROM links) THEN 0 ELSE score END) OVER ()) / count(*) OVER ()
    FROM rounds LEFT JOIN (
        SELECT to_port_id, sum(score * share) AS received FROM rounds JOIN links ON from_port_id = port_id GROUP BY to_port_id
    ) ON to_port_id = port_id
    WHERE round_no < 20
)
SELECT port_id, score FROM rounds WHERE round_no = 20
