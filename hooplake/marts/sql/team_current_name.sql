SELECT teamid AS team_number, text_hash(teamid) AS team_id, teamname AS team_name, teamcity AS team_city,
    game_date AS last_game_date, name_count
FROM named_team
JOIN (SELECT teamid, count(DISTINCT (teamname, teamcity)) AS name_count FROM team_statistics GROUP BY ALL)
USING (teamid)
