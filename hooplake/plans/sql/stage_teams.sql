SELECT * EXCLUDE (pk) FROM staged_teams(team_statistics) QUALIFY dwh_date = max(dwh_date) OVER ()
