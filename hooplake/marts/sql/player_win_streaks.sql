WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY personid ORDER BY game_date, gameid)
        - row_number() OVER (PARTITION BY personid, is_win ORDER BY game_date, gameid) AS streak
    FROM dated_appearance
),
longest AS (
    SELECT personid, count(*) OVER (PARTITION BY personid) AS streaks, count(*) AS wins,
        min(game_date) AS start_date, max(game_date) AS end_date
    FROM numbered WHERE is_win GROUP BY personid, streak
    QUALIFY row_number() OVER (PARTITION BY personid ORDER BY wins DESC, streak) = 1
)
SELECT personid, coalesce(streaks, 0) AS streak_count, coalesce(wins, 0) AS longest_streak, start_date, end_date
FROM (SELECT DISTINCT personid FROM dated_appearance) LEFT JOIN longest USING (personid)
