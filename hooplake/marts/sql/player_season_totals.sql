SELECT personid, season, count(*) AS games_played, count(*) FILTER (is_win) AS wins,
    sum(minutes) AS total_minutes, sum(coalesce(points, 0))::BIGINT AS points,
    sum(coalesce(assists, 0))::BIGINT AS assists, sum(rebounds)::BIGINT AS rebounds,
    sum(shots_made) FILTER (shots IS NOT NULL)
        / nullif(greatest(sum(shots) FILTER (shots_made IS NOT NULL), 0), 0) AS field_goal_share,
    sum(threes_made) FILTER (threes IS NOT NULL)
        / nullif(greatest(sum(threes) FILTER (threes_made IS NOT NULL), 0), 0) AS three_point_share
FROM dated_appearance GROUP BY personid, season
