WITH ready AS (
    SELECT run_date, row_number() OVER (ORDER BY requested_at, request_id) AS run
    FROM checked_request WHERE status = 'ready'
),
runs AS (SELECT s.*, run FROM staged_games(landed_game) AS s JOIN ready ON dwh_date = run_date)
SELECT * FROM merged(runs)
