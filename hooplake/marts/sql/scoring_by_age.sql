SELECT (strftime(game_date, '%Y%m%d')::INTEGER - strftime(birth_date, '%Y%m%d')::INTEGER) // 10000 AS age,
    count(*) AS appearances, count(DISTINCT personid) AS player_count, avg(minutes) AS avg_minutes,
    36 * sum(points) / sum(minutes) AS points_per_36
FROM dated_appearance JOIN current_player USING (personid)
WHERE points IS NOT NULL AND birth_date <= game_date GROUP BY ALL
