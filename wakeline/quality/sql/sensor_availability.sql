-- uses: reports
SELECT user_id, count(*) AS reports, count(*) FILTER (position) AS no_position, count(*) FILTER (speed) AS no_speed,
       count(*) FILTER (course) AS no_course, count(*) FILTER (heading) AS no_heading, count(*) FILTER (turn) AS no_turn,
       count(*) FILTER (clock) AS no_clock, avg((NOT (position OR speed OR course OR heading OR turn OR clock))::INTEGER) AS full_share
FROM (
    SELECT user_id, abs(latitude) > 90 OR abs(longitude) > 180 AS position, sog = 102.3::FLOAT AS speed, cog = 360 AS course,
           true_heading = 511 AS heading, rate_of_turn = -128 AS turn, "timestamp" >= 60 AS clock
    FROM reports
)
GROUP BY user_id
