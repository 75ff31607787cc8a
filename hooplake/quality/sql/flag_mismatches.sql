WITH cells AS (
    SELECT 'player_statistics' AS table_name, row_id, 'win' AS column_name, win AS raw_value, dwh_date
    FROM player_statistics WHERE win <> '1'
    UNION ALL
    SELECT 'players', row_id, column_name, raw_value, dwh_date
    FROM players UNPIVOT (raw_value FOR column_name IN (guard, forward, center)) WHERE raw_value <> 'True'
)
SELECT table_name, row_id, column_name, raw_value, as_flag(raw_value) AS as_flag, dwh_date
FROM cells WHERE as_flag(raw_value) OR as_number(raw_value) = 1
