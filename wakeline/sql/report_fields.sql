-- The fields of a report: place, column name, feed key, JSON type and range.
SELECT * FROM (VALUES
    (1, 'message_id', 'MessageID', 'integer', 0, 255),
    (2, 'user_id', 'UserID', 'id', -9223372036854775808, 9223372036854775807),
    (3, 'longitude', 'Longitude', 'number', NULL, NULL),
    (4, 'latitude', 'Latitude', 'number', NULL, NULL),
    (5, 'position_accuracy', 'PositionAccuracy', 'boolean', NULL, NULL),
    (6, 'raim', 'Raim', 'boolean', NULL, NULL),
    (7, 'timestamp', 'Timestamp', 'integer', 0, 255),
    (8, 'cog', 'Cog', 'number', NULL, NULL),
    (9, 'sog', 'Sog', 'number', NULL, NULL),
    (10, 'true_heading', 'TrueHeading', 'integer', 0, 65535),
    (11, 'rate_of_turn', 'RateOfTurn', 'integer', -32768, 32767),
    (12, 'navigational_status', 'NavigationalStatus', 'integer', 0, 255),
    (13, 'special_manoeuvre_indicator', 'SpecialManoeuvreIndicator', 'integer', 0, 255),
    (14, 'produced_at', NULL, 'time', NULL, NULL)) fields(place, field_name, feed_key, kind, low, high)
