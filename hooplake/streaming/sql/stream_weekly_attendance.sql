SELECT date_trunc('week', game_date)::DATE AS week_start, gametype, count(*) AS game_count,
    sum(greatest(attendance, 0))::BIGINT AS total_attendance
FROM current_game WHERE game_date IS NOT NULL GROUP BY ALL
