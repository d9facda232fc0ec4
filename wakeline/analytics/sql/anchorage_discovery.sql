-- uses: fixes
WITH RECURSIVE idle AS (
    SELECT user_id, latitude, longitude, floor(latitude * 256)::INTEGER AS y, floor(longitude * 256)::INTEGER AS x
    FROM fixes WHERE sog < 0.5
),
dense AS (SELECT y, x FROM idle GROUP BY ALL HAVING count(*) >= 5),
linked(y, x, site) AS (
    SELECT y, x, {'y': y, 'x': x} FROM dense
    UNION
    SELECT dense.y, dense.x, site FROM linked JOIN dense ON abs(dense.y - linked.y) <= 1 AND abs(dense.x - linked.x) <= 1
)
SELECT site.y AS cell_y, site.x AS cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS fixes, count(DISTINCT user_id) AS vessels,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM idle JOIN (SELECT y, x, min(site) AS site FROM linked GROUP BY y, x) USING (y, x)
GROUP BY site
