WITH newest AS (
    SELECT * FROM games
    QUALIFY row_number() OVER (PARTITION BY text_hash(gameid) ORDER BY dwh_date DESC, row_id DESC) = 1
)
SELECT * EXCLUDE (pk) FROM staged_games(newest)
