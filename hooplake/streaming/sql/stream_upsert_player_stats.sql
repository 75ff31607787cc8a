WITH newest AS (
    SELECT * FROM player_statistics QUALIFY row_number() OVER (
        PARTITION BY text_hash(personid || ':' || gameid) ORDER BY dwh_date DESC, row_id DESC
    ) = 1
)
SELECT * EXCLUDE (pk) FROM staged_lines(newest)
