SELECT * EXCLUDE (pk) FROM staged_games(games) QUALIFY dwh_date = max(dwh_date) OVER ()
