WITH runs AS (
    SELECT s.*, dwh_date AS run
    FROM staged_players(landed_player) AS s JOIN complete_date USING (dwh_date) WHERE is_first OR is_last
)
SELECT * FROM merged(runs)
