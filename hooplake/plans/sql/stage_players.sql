SELECT * EXCLUDE (pk) FROM staged_players(players) QUALIFY dwh_date = max(dwh_date) OVER ()
