WITH days AS (
    SELECT personid, game_date, arg_max(teamid, gameid) AS teamid
    FROM dated_appearance SEMI JOIN game_side USING (gameid, teamid)
    WHERE personid NOT IN ('0', '') GROUP BY personid, game_date
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY personid ORDER BY game_date)
        - row_number() OVER (PARTITION BY personid, teamid ORDER BY game_date) AS island
    FROM days
)
SELECT personid, row_number() OVER (PARTITION BY personid ORDER BY min(game_date)) AS stint_no, teamid,
    min(game_date) AS first_game, max(game_date) AS last_game, count(*) AS game_days
FROM islands GROUP BY personid, teamid, island
