WITH runs AS (SELECT *, dwh_date AS run FROM staged_games(games))
SELECT * FROM merged(runs)
