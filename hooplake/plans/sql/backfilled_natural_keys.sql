WITH staged AS (
    SELECT 'team' AS entity, teamid, NULL AS gameid, NULL AS personid, dwh_date
    FROM (SELECT DISTINCT * FROM landed_team)
    UNION ALL SELECT 'game', NULL, gameid, NULL, dwh_date FROM landed_game
    UNION ALL SELECT 'game_stat', NULL, if(personid NOTNULL, gameid, NULL), if(gameid NOTNULL, personid, NULL), dwh_date
    FROM landed_line
    UNION ALL SELECT 'player', NULL, NULL, personid, dwh_date FROM landed_player
),
sent AS (SELECT staged.*, count(*) AS n FROM staged SEMI JOIN complete_date USING (dwh_date) GROUP BY ALL)
SELECT entity, teamid, gameid, personid, arg_min(n, dwh_date) AS row_count,
    coalesce(max(dwh_date) FILTER (n = 1), min(dwh_date)) AS dwh_date
FROM sent GROUP BY entity, teamid, gameid, personid
