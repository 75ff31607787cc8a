WITH runs AS (SELECT *, dwh_date AS run FROM staged_teams(team_statistics))
SELECT * FROM merged(runs)
