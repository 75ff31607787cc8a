WITH cells AS (
    SELECT 'player_statistics' AS table_name, column_name, dwh_date, written FROM player_statistics
    UNPIVOT INCLUDE NULLS (
        written FOR column_name IN (COLUMNS(* EXCLUDE (row_id, personid, gameid, teamid, win, remark, dwh_date))))
    UNION ALL
    SELECT 'games', column_name, dwh_date, written FROM games
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (gamedate, attendance))
    UNION ALL
    SELECT 'players', column_name, dwh_date, written FROM players
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (birthdate, height, bodyweight, guard, forward, center))
),
kinds AS (
    SELECT *, CASE
        WHEN column_name IN ('numminutes', 'height', 'bodyweight') THEN 'number'
        WHEN column_name IN ('gamedate', 'birthdate') THEN 'date'
        WHEN column_name IN ('guard', 'forward', 'center') THEN 'flag'
        ELSE 'count'
    END AS kind,
    written IS NOT NULL AND CASE kind
        WHEN 'number' THEN as_number(written) IS NULL
        WHEN 'date' THEN as_date(written) IS NULL
        WHEN 'flag' THEN as_flag(written) IS NULL
        ELSE as_count(written) IS NULL
    END AS failed
    FROM cells
)
SELECT table_name, column_name, dwh_date, count(*) AS row_count, count(*) - count(written) AS null_count,
    count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (kind = 'count' AND NOT failed AND as_number(written) % 1 <> 0) AS truncated_count,
    min(written) FILTER (failed) AS first_failed
FROM kinds GROUP BY ALL
