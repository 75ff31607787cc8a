WITH records AS (
    SELECT season, teamid, (SELECT min(league) FROM team_era WHERE team_era.teamid = s.teamid) AS league,
        count(*) FILTER (scored > conceded) AS wins, count(*) FILTER (scored < conceded) AS losses,
        sum(scored)::BIGINT AS points_for, sum(conceded)::BIGINT AS points_against, wins / count(*) AS win_share
    FROM game_side AS s SEMI JOIN game_result USING (gameid)
    WHERE gametype = 'Regular Season' GROUP BY season, teamid
)
SELECT *, (rank() OVER (PARTITION BY season, league ORDER BY win_share DESC))::INTEGER AS place FROM records
