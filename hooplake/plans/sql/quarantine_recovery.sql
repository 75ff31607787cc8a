-- The table that the merges would have built if exact repeats of a stored key had counted as one row.
WITH runs AS (
    SELECT *, dwh_date AS run FROM staged_games(games) AS s
    QUALIFY dwh_date = min(dwh_date) OVER (PARTITION BY pk) OR row_number() OVER (PARTITION BY s) = 1
)
SELECT * FROM merged(runs)
