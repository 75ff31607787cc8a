WITH staged AS (
    SELECT 'team' AS name, pk, dwh_date FROM staged_teams(landed_team)
    UNION ALL SELECT 'game', pk, dwh_date FROM staged_games(landed_game)
    UNION ALL SELECT 'game_stat', pk, dwh_date FROM staged_lines(landed_line)
    UNION ALL SELECT 'player', pk, dwh_date FROM staged_players(landed_player)
),
runs AS (
    SELECT name, staged.pk AS key_value, dwh_date, name || staged.pk AS pk, dwh_date AS run
    FROM staged JOIN complete_date USING (dwh_date) WHERE is_first OR is_last
),
stored AS (
    SELECT 'raw' AS layer, table_name, dwh_date, NULL AS key_value
    FROM landed_row JOIN complete_date USING (dwh_date) WHERE is_last
    UNION ALL SELECT 'staging', name, dwh_date, pk FROM staged JOIN complete_date USING (dwh_date) WHERE is_last
    UNION ALL SELECT 'prod', name, dwh_date, key_value FROM merged(runs)
)
SELECT layer, table_name, dwh_date, count(*) AS row_count, sum(key_value)::BIGINT AS key_sum
FROM stored GROUP BY ALL
