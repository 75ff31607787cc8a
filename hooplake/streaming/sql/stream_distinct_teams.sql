SELECT * EXCLUDE (pk) FROM staged_teams(team_statistics)
