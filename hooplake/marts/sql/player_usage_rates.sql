WITH own AS (
    SELECT personid, gameid, teamid, season, minutes, rebounds, coalesce(shots_made, 0) AS baskets,
        coalesce(shots, 0) + 0.44::DOUBLE * coalesce(free_throws, 0) AS tries, tries + coalesce(turnovers, 0) AS plays,
        coalesce(assists, 0) AS helped, coalesce(points, 0) AS scored
    FROM appearance JOIN game_result USING (gameid) WHERE teamid IN (hometeamid, awayteamid)
),
shares AS (
    SELECT *, 5 * (minutes / sum(minutes) OVER side) AS share, sum(plays) OVER side AS side_plays,
        sum(baskets) OVER side AS side_baskets, sum(rebounds) OVER (PARTITION BY gameid) AS game_rebounds
    FROM own WINDOW side AS (PARTITION BY gameid, teamid)
)
SELECT personid, season, teamid, count(*) AS games_played,
    if(sum(share * side_plays) > 0.001, sum(plays) / sum(share * side_plays), NULL) AS usage_rate,
    if(sum(share * game_rebounds) > 0.001, sum(rebounds) / sum(share * game_rebounds), NULL) AS rebound_rate,
    if(sum(share * side_baskets - baskets) > 0.001, sum(helped) / sum(share * side_baskets - baskets), NULL)
        AS assist_rate,
    if(2 * sum(tries) > 0.001, sum(scored) / (2 * sum(tries)), NULL) AS true_shooting
FROM shares GROUP BY ALL
