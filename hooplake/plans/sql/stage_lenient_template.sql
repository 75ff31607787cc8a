WITH limited AS (
    SELECT * REPLACE (CASE
        WHEN isnan(as_number(attendance)) THEN '0'
        WHEN as_number(attendance) > 2147483647 THEN '2147483647'
        WHEN as_number(attendance) < -2147483648 THEN '-2147483648'
        ELSE attendance
    END AS attendance) FROM games
)
SELECT * EXCLUDE (pk) FROM staged_games(limited) QUALIFY dwh_date = max(dwh_date) OVER ()
