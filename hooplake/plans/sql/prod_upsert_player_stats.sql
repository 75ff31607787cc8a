WITH runs AS (SELECT *, dwh_date AS run FROM staged_lines(player_statistics))
SELECT * FROM merged(runs)
