-- uses: raw
-- Every raw row with its rank among the versions of its report; 1 wins.
SELECT *, row_number() OVER (
    PARTITION BY user_id, produced_at
    ORDER BY consumed_at DESC, message_id DESC, longitude DESC, latitude DESC, position_accuracy DESC, raim DESC,
             "timestamp" DESC, cog DESC, sog DESC, true_heading DESC, rate_of_turn DESC, navigational_status DESC,
             special_manoeuvre_indicator DESC) AS version_no
FROM raw
