-- uses: meetings
WITH RECURSIVE links AS MATERIALIZED (
    SELECT met_at::DATE AS day, user_a AS user_id, user_b AS partner FROM meetings
    UNION
    SELECT met_at::DATE, user_b, user_a FROM meetings
),
reached(day, user_id, member) AS (
    SELECT day, user_id, user_id FROM links
    UNION
    SELECT links.day, reached.user_id, partner FROM reached JOIN links ON links.day = reached.day AND links.user_id = member
)
SELECT day, user_id, min(member) AS group_id, count(DISTINCT member) AS group_size, any_value(partners) AS partners
FROM reached JOIN (SELECT day, user_id, count(*) AS partners FROM links GROUP BY ALL) USING (day, user_id)
GROUP BY day, user_id
