SELECT personid, gameid, points, line.dwh_date AS line_run_date, game_date, gametype AS game_type,
    game.dwh_date AS game_run_date
FROM current_line AS line JOIN current_game AS game USING (gameid)
