WITH runs AS (SELECT *, dwh_date AS run FROM staged_players(players))
SELECT * FROM merged(runs)
