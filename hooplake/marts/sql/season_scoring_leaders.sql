WITH qualified AS (
    SELECT season, personid, count(*) AS games_played, sum(points) / count(*) AS points_per_game
    FROM dated_appearance WHERE points IS NOT NULL AND gametype = 'Regular Season'
    GROUP BY ALL HAVING games_played >= 10
)
SELECT season, personid, full_name, games_played, points_per_game,
    (rank() OVER (PARTITION BY season ORDER BY points_per_game DESC))::INTEGER AS place
FROM qualified LEFT JOIN current_player USING (personid) QUALIFY place <= 10
