-- uses: versions
-- Every version in the columns of the staging table.
SELECT produced_at, consumed_at, date_diff('millisecond', produced_at, consumed_at) AS lag_ms, user_id, longitude, latitude,
       position_accuracy, raim, "timestamp" AS utc_second, message_id, navigational_status, special_manoeuvre_indicator,
       nullif(cog, 360::FLOAT) AS cog, nullif(sog, 102.3::FLOAT) AS sog, nullif(true_heading, 511) AS true_heading,
       nullif(rate_of_turn, -128) AS rate_of_turn, version_no
FROM versions
