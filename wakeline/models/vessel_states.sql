-- What the map said of each vessel, and from when to when. It needs the function motion_class.
-- key: user_id
-- update: history
SELECT user_id,
       status_label(navigational_status) AS navigational_status,
       motion_class(sog) AS motion,
       last_seen_at >= :as_of - INTERVAL 1 HOUR AS in_coverage
FROM vessel_last_position
