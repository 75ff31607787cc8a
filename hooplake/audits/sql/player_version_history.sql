WITH daily AS (
    SELECT * FROM players WHERE personid IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY personid, dwh_date)
),
tracked AS (
    SELECT player_number, dwh_date, struct_pack(
        first_name, last_name, birth_date, home_country, height_inches, weight_pound, playing_positions) AS state
    FROM staged_players(daily)
),
changed AS (
    SELECT * FROM tracked
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY player_number ORDER BY dwh_date)
)
SELECT player_number, (row_number() OVER player)::INTEGER AS version_no, state.*,
    dwh_date AS valid_from, lead(dwh_date) OVER player AS valid_to
FROM changed WINDOW player AS (PARTITION BY player_number ORDER BY dwh_date)
