WITH runs AS (SELECT *, dwh_date AS run FROM staged_players(players) QUALIFY dwh_date < max(dwh_date) OVER ())
SELECT * FROM merged(runs)
