WITH played AS (
    SELECT personid, points, game_date,
        len([points, assists, blocks, steals, rebounds].filter(lambda n: n >= 10)) AS doubles
    FROM appearance LEFT JOIN current_game USING (gameid)
)
SELECT personid, full_name, count(doubles) AS games_played, sum(coalesce(played.points, 0))::BIGINT AS points,
    max(played.points) AS best_points, count(*) FILTER (doubles >= 2) AS double_doubles,
    count(*) FILTER (doubles >= 3) AS triple_doubles, min(game_date) AS first_game, max(game_date) AS last_game
FROM current_player LEFT JOIN played USING (personid) GROUP BY personid, full_name
