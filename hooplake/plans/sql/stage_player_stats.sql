SELECT * EXCLUDE (pk) FROM staged_lines(player_statistics) QUALIFY dwh_date = max(dwh_date) OVER ()
