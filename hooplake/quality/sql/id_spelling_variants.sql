WITH cells AS (
    SELECT 'player_statistics' AS table_name, column_name, id_text, dwh_date
    FROM player_statistics UNPIVOT (id_text FOR column_name IN (personid, gameid, teamid))
    UNION ALL SELECT 'games', column_name, id_text, dwh_date
    FROM games UNPIVOT (id_text FOR column_name IN (gameid, hometeamid, awayteamid))
    UNION ALL SELECT 'players', 'personid', personid, dwh_date FROM players
    UNION ALL SELECT 'team_statistics', column_name, id_text, dwh_date
    FROM team_statistics UNPIVOT (id_text FOR column_name IN (teamid, gameid))
    UNION ALL SELECT 'team_histories', 'teamid', teamid, dwh_date FROM team_histories
),
spellings AS (
    SELECT table_name, column_name, id_text,
        coalesce(nullif(ltrim(split_part(trim(id_text, ' '), '.', 1), '0'), ''), '0') AS plain_id,
        count(*) AS row_count, min(dwh_date) AS first_seen
    FROM cells WHERE regexp_full_match(id_text, ' *\d+(\.0+)? *') GROUP BY ALL
)
SELECT table_name, column_name, id_text, plain_id, row_count,
    max(if(id_text = plain_id, row_count, 0)) OVER (PARTITION BY table_name, column_name, plain_id)
        AS plain_row_count,
    first_seen
FROM spellings QUALIFY id_text <> plain_id
