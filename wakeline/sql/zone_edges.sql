SELECT zone_id, zone_kind, speed_limit_kn, ring[n].latitude AS y1, ring[n].longitude AS x1,
       ring[n % len(ring) + 1].latitude AS y2, ring[n % len(ring) + 1].longitude AS x2
FROM (SELECT *, generate_subscripts(ring, 1) AS n FROM sea_zones)
