SELECT personid, gameid, game_date, row_number() OVER career AS game_no, points,
    avg(points) OVER (career ROWS 9 PRECEDING) AS form_points,
    (sum(coalesce(points, 0)) OVER career)::BIGINT AS career_points
FROM dated_appearance WINDOW career AS (PARTITION BY personid ORDER BY game_date, gameid)
