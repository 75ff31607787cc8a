WITH box AS (
    SELECT season, gameid, teamid, scored, conceded,
        sum(coalesce(COLUMNS('^(shots|shots_made|threes_made|free_throws|offensive|defensive|turnovers)$'), 0))
    FROM game_side SEMI JOIN game_result USING (gameid) JOIN current_line USING (gameid, teamid) GROUP BY ALL
),
estimated AS (SELECT *, shots + turnovers - offensive + 0.44::DOUBLE * free_throws AS possessions FROM box),
summed AS (
    SELECT us.season, us.teamid, count(*) AS games_played, sum(us.scored) AS scored, sum(us.conceded) AS conceded,
        sum((us.possessions + them.possessions) / 2) AS played, sum(us.shots) AS shots,
        sum(us.shots_made + us.threes_made / 2) AS made, sum(us.turnovers) AS turnovers,
        sum(us.offensive) AS offensive, sum(us.offensive + them.defensive) AS misses,
        sum(us.free_throws) AS free_throws
    FROM estimated AS us JOIN estimated AS them ON us.gameid = them.gameid AND us.teamid <> them.teamid
    GROUP BY ALL
)
SELECT season, teamid, games_played, played / games_played AS pace,
    if(played > 0, 100 * scored / played, NULL) AS offensive_rating,
    if(played > 0, 100 * conceded / played, NULL) AS defensive_rating,
    if(shots > 0, made / shots, NULL) AS effective_field_goal_share,
    if(played > 0, turnovers / played, NULL) AS turnover_share,
    if(misses > 0, offensive / misses, NULL) AS offensive_rebound_share,
    if(shots > 0, free_throws / shots, NULL) AS free_throw_rate
FROM summed
