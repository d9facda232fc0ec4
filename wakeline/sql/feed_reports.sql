-- uses: feed_verdicts
-- The good position reports in the home area, flattened.
SELECT r.MessageID AS message_id, r.UserID::VARCHAR AS user_id, r.Longitude AS longitude, r.Latitude AS latitude,
       r.PositionAccuracy AS position_accuracy, r.Raim AS raim, r."Timestamp" AS "timestamp", r.Cog AS cog, r.Sog AS sog,
       r.TrueHeading AS true_heading, r.RateOfTurn AS rate_of_turn, r.NavigationalStatus AS navigational_status,
       r.SpecialManoeuvreIndicator AS special_manoeuvre_indicator, received_at
FROM (
    SELECT received_at, from_json(document -> '$.Message.PositionReport', '{
        "MessageID": "SMALLINT", "UserID": "BIGINT", "Longitude": "DOUBLE", "Latitude": "DOUBLE", "PositionAccuracy": "BOOLEAN",
        "Raim": "BOOLEAN", "Timestamp": "SMALLINT", "Cog": "DOUBLE", "Sog": "DOUBLE", "TrueHeading": "INTEGER",
        "RateOfTurn": "SMALLINT", "NavigationalStatus": "SMALLINT", "SpecialManoeuvreIndicator": "SMALLINT"}') AS r
    FROM feed_verdicts WHERE is_report AND reason IS NULL
)
WHERE r.Latitude BETWEEN 40.87::DOUBLE AND 41.11::DOUBLE AND r.Longitude BETWEEN 28.69::DOUBLE AND 29.14::DOUBLE
