WITH staged AS (
    SELECT 'team' AS entity, pk, dwh_date FROM staged_teams(landed_team)
    UNION ALL SELECT 'game', pk, dwh_date FROM staged_games(landed_game)
    UNION ALL SELECT 'game_stat', pk, dwh_date FROM staged_lines(landed_line)
    UNION ALL SELECT 'player', pk, dwh_date FROM staged_players(landed_player)
),
runs AS (
    SELECT entity, staged.pk AS key_value, dwh_date, entity || staged.pk AS pk, dwh_date AS run
    FROM staged JOIN complete_date USING (dwh_date)
)
SELECT entity, key_value, count(*) AS row_count, dwh_date FROM merged(runs) GROUP BY ALL
