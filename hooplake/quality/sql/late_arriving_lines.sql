WITH line AS (
    SELECT personid, gameid, min(dwh_date) AS first_date FROM player_statistics
    WHERE personid IS NOT NULL AND gameid IS NOT NULL GROUP BY ALL
),
game AS (SELECT gameid, min(dwh_date) AS arrival FROM games GROUP BY ALL)
SELECT first_date, (first_date - arrival)::INTEGER AS lag_days, count(*) AS line_count,
    count(DISTINCT gameid) AS game_count
FROM line LEFT JOIN game USING (gameid) GROUP BY ALL
