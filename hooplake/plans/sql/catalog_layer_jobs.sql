WITH ends AS (SELECT dwh_date, dwh_date AS run, is_last FROM complete_date WHERE is_first OR is_last),
teams AS (FROM staged_teams(landed_team) JOIN ends USING (dwh_date)),
matches AS (FROM staged_games(landed_game) JOIN ends USING (dwh_date)),
lines AS (FROM staged_lines(landed_line) JOIN ends USING (dwh_date)),
people AS (FROM staged_players(landed_player) JOIN ends USING (dwh_date)),
stored(layer, table_name, cell) AS (
    SELECT 'raw', table_name, json_merge_patch(to_json(cell), to_json({dwh_date: dwh_date, is_last: true}))
    FROM landed_row JOIN ends USING (dwh_date) WHERE is_last
    UNION ALL SELECT 'staging', 'team', to_json(t) FROM teams AS t WHERE is_last
    UNION ALL SELECT 'staging', 'game', to_json(t) FROM matches AS t WHERE is_last
    UNION ALL SELECT 'staging', 'game_stat', to_json(t) FROM lines AS t WHERE is_last
    UNION ALL SELECT 'staging', 'player', to_json(t) FROM people AS t WHERE is_last
    UNION ALL SELECT 'prod', 'team', to_json(t) FROM merged(teams) AS t
    UNION ALL SELECT 'prod', 'game', to_json(t) FROM merged(matches) AS t
    UNION ALL SELECT 'prod', 'game_stat', to_json(t) FROM merged(lines) AS t
    UNION ALL SELECT 'prod', 'player', to_json(t) FROM merged(people) AS t
),
typed(table_name, data_type, names) AS (
    VALUES ('team', 'int', 'team_id'), ('team', 'string', 'team_number team_name team_city'),
        ('game', 'int', 'game_id home_team_id away_team_id attendance'), ('game', 'string', 'game_type'),
        ('game_stat', 'int', 'id player_id game_id points assists blocks steals score_attempts score_mades'),
        ('game_stat', 'int', 'three_points_attempts three_points_made free_throw_attempts free_throw_made'),
        ('game_stat', 'int', 'defence_rebounds offense_rebounds fouls turnovers'),
        ('game_stat', 'boolean', 'is_win'), ('game_stat', 'double', 'played_minutes'),
        ('player', 'int', 'player_id'), ('player', 'boolean', 'is_guard is_forward is_center'),
        ('player', 'string', 'player_number first_name last_name full_name home_country'),
        ('player', 'string', 'height_foot_inches playing_positions'),
        ('player', 'double', 'height_inches height_cm weight_pound weight_kg'),
        ('team', 'date', 'dwh_date'), ('game', 'date', 'game_date dwh_date'),
        ('game_stat', 'date', 'dwh_date'), ('player', 'date', 'birth_date dwh_date')
),
listed AS (
    SELECT layer, table_name, unnest(string_split(names, ' ')) AS column_name, data_type
    FROM typed, (VALUES ('staging'), ('prod')) AS layers(layer), ends
    UNION SELECT 'raw', table_name, name, if(name = 'dwh_date', 'date', 'string')
    FROM export_record JOIN ends USING (dwh_date), unnest(list_append(names, 'dwh_date')) AS header(name) WHERE is_last
)
SELECT layer, table_name, column_name, data_type, column_name = 'dwh_date' AS is_partition, count(cell) AS row_count,
    count(*) FILTER ((cell ->> 'is_last') = 'true') AS latest_rows, count(cell ->> column_name) AS filled_count
FROM listed LEFT JOIN stored USING (layer, table_name) GROUP BY ALL
