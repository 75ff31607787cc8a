SELECT CASE grouping(season, gametype, hometeamid)
        WHEN 0 THEN 'team' WHEN 1 THEN 'type' WHEN 3 THEN 'season' ELSE 'all'
    END AS grain,
    season, gametype, hometeamid, count(*) AS game_count, count(crowd) AS counted_games,
    sum(crowd)::BIGINT AS total_attendance, avg(crowd) AS avg_attendance, max(crowd) AS max_attendance
FROM (SELECT *, if(attendance > 0, attendance, NULL) AS crowd FROM current_game)
GROUP BY ROLLUP (season, gametype, hometeamid)
