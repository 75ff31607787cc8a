WITH latest AS (
    SELECT gameid, teamid, as_count(teamscore) AS score FROM team_statistics
    QUALIFY dwh_date = max(dwh_date) OVER (PARTITION BY gameid, teamid)
),
by_team AS (SELECT gameid, teamid, max(score) AS team_score FROM latest GROUP BY ALL)
SELECT gameid, side, teamid, scored AS game_score, team_score, sum(points)::BIGINT AS line_points,
    count(personid) AS line_count
FROM game_side LEFT JOIN by_team USING (gameid, teamid) LEFT JOIN current_line USING (gameid, teamid)
GROUP BY ALL HAVING (scored = team_score AND scored = line_points) IS NOT TRUE
