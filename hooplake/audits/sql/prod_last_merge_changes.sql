WITH runs AS (SELECT *, dwh_date AS run FROM staged_players(players)),
earlier_runs AS (FROM runs QUALIFY run < max(run) OVER ()),
cells AS (
    SELECT * FROM (
        SELECT player_id, old_date, new_date, COLUMNS(* EXCLUDE (player_id, old_date, new_date))::VARCHAR FROM (
            SELECT * RENAME (dwh_date AS old_date) FROM merged(earlier_runs)
            UNION ALL BY NAME
            SELECT * RENAME (dwh_date AS new_date) FROM merged(runs)
        )
    ) UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (player_id, old_date, new_date))))
),
compared AS (
    SELECT player_id, name,
        list(content ORDER BY content) FILTER (cells.old_date IS NOT NULL)
            IS DISTINCT FROM list(content ORDER BY content) FILTER (cells.new_date IS NOT NULL) AS differs,
        max(old_date) AS old_date, max(new_date) AS new_date,
        list_position([
            'player_number', 'first_name', 'last_name', 'full_name', 'birth_date', 'home_country',
            'height_inches', 'height_foot_inches', 'height_cm', 'weight_pound', 'weight_kg',
            'is_guard', 'is_forward', 'is_center', 'playing_positions'
        ], name) AS place
    FROM cells GROUP BY player_id, name
)
SELECT player_id, if(old_date IS NULL, 'inserted', 'changed') AS change_type,
    string_agg(name, ',' ORDER BY place) FILTER (old_date IS NOT NULL) AS changed_columns, old_date, new_date
FROM compared WHERE old_date IS NULL OR differs
GROUP BY player_id, old_date, new_date
