WITH rested AS (
    SELECT *, game_date - lag(game_date) OVER (PARTITION BY teamid, season ORDER BY game_date, gameid) AS rest
    FROM game_side SEMI JOIN game_result USING (gameid)
)
SELECT if(rest > 10, 10, rest)::INTEGER AS rest_days, side, count(*) AS team_games,
    count(*) FILTER (scored > conceded) AS wins, avg(scored::BIGINT - conceded) AS avg_margin
FROM rested GROUP BY ALL
