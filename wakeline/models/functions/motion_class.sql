-- A speed over ground in words: stopped, slow or under way; null if the speed is.
-- takes: knots FLOAT
-- returns: STRING
CASE WHEN knots < 0.5 THEN 'stopped' WHEN knots < 5 THEN 'slow' WHEN knots >= 5 THEN 'under way' END
