-- uses: topic_verdicts
-- The good topic records as rows of the raw table.
SELECT r.produced_at, consumed_at, r.message_id, r.user_id, r.longitude, r.latitude, r.position_accuracy, r.raim, r."timestamp",
       r.cog::FLOAT AS cog, r.sog::FLOAT AS sog, r.true_heading, r.rate_of_turn, r.navigational_status, r.special_manoeuvre_indicator
FROM (
    SELECT consumed_at, from_json(document, '{
        "produced_at": "TIMESTAMP", "message_id": "SMALLINT", "user_id": "VARCHAR", "longitude": "DOUBLE", "latitude": "DOUBLE",
        "position_accuracy": "BOOLEAN", "raim": "BOOLEAN", "timestamp": "SMALLINT", "cog": "DOUBLE", "sog": "DOUBLE",
        "true_heading": "INTEGER", "rate_of_turn": "SMALLINT", "navigational_status": "SMALLINT",
        "special_manoeuvre_indicator": "SMALLINT"}') AS r
    FROM topic_verdicts WHERE reason IS NULL
)
