WITH orphans AS (
    SELECT 'line_player' AS relation, personid AS missing_id, dwh_date
    FROM current_line ANTI JOIN players USING (personid)
    UNION ALL SELECT 'line_game', gameid, dwh_date FROM current_line ANTI JOIN games USING (gameid)
    UNION ALL SELECT 'game_home_team', hometeamid, dwh_date
    FROM current_game ANTI JOIN team_statistics ON teamid = hometeamid
    UNION ALL SELECT 'game_away_team', awayteamid, dwh_date
    FROM current_game ANTI JOIN team_statistics ON teamid = awayteamid
)
SELECT relation, missing_id, count(*) AS referring_rows, max(dwh_date) AS last_seen FROM orphans GROUP BY ALL
