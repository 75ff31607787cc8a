SELECT gameid, dwh_date, concat_ws(',',
    if(game_date IS NULL, 'no_date', NULL),
    if(hometeamid IS NULL OR awayteamid IS NULL, 'no_team', NULL),
    if(hometeamid = awayteamid, 'same_team', NULL),
    if(homescore IS NULL OR awayscore IS NULL, 'no_score', NULL),
    if(homescore = awayscore, 'tied', NULL)
) AS reasons
FROM current_game ANTI JOIN game_result USING (gameid)
