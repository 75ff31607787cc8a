WITH cells AS (
    SELECT 'player_statistics' AS table_name, column_name, dwh_date, written FROM player_statistics
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (row_id, dwh_date))))
    UNION ALL SELECT 'games', column_name, dwh_date, written FROM games
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (row_id, dwh_date))))
    UNION ALL SELECT 'players', column_name, dwh_date, written FROM players
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (row_id, dwh_date))))
    UNION ALL SELECT 'team_statistics', column_name, dwh_date, written FROM team_statistics
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (dwh_date))))
    UNION ALL SELECT 'team_histories', column_name, dwh_date, written FROM team_histories
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (dwh_date))))
),
counted AS (SELECT *, count(*) AS n, count(written) AS filled FROM cells GROUP BY ALL)
SELECT table_name, column_name, dwh_date, sum(n)::BIGINT AS row_count, sum(n - filled)::BIGINT AS null_count,
    count(written) AS distinct_count, max(length(written))::INTEGER AS max_length,
    first(written ORDER BY filled DESC, written) AS top_value, max(filled) AS top_count
FROM counted GROUP BY ALL
