WITH compared AS (
    SELECT gameid, teamid, CASE
        WHEN teamid IS NULL OR teamid NOT IN (hometeamid, awayteamid) THEN 'team_not_in_game'
        WHEN teamid = if(homescore > awayscore, hometeamid, awayteamid) THEN if(is_win, NULL, 'win_not_marked')
        WHEN is_win THEN 'loss_marked_as_win'
    END AS problem
    FROM current_line JOIN game_result USING (gameid)
)
SELECT gameid, teamid, problem, count(*) AS line_count FROM compared WHERE problem IS NOT NULL GROUP BY ALL
