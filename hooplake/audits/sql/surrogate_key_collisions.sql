WITH sent AS (
    SELECT 'team' AS entity, teamid AS natural_key FROM team_statistics
    UNION ALL SELECT 'game', gameid FROM games
    UNION ALL SELECT 'player', personid FROM players
    UNION ALL SELECT 'game_stat', personid || ':' || gameid FROM player_statistics
),
counted AS (SELECT entity, natural_key, count(*) AS row_count FROM sent GROUP BY ALL)
SELECT entity, natural_key, key_value, count(*) OVER (PARTITION BY entity, key_value) AS sharing_keys, row_count
FROM (SELECT *, text_hash(natural_key) AS key_value FROM counted) QUALIFY sharing_keys > 1
