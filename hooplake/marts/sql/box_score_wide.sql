SELECT personid, gameid, season, g.game_date, gametype AS game_type, home.teamname AS home_team_name,
    away.teamname AS away_team_name, full_name, home_country, playing_positions, is_win,
    minutes AS played_minutes, points, assists
FROM current_line
LEFT JOIN current_game AS g USING (gameid)
LEFT JOIN current_player USING (personid)
LEFT JOIN named_team AS home ON home.teamid = hometeamid
LEFT JOIN named_team AS away ON away.teamid = awayteamid
