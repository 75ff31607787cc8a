WITH produced AS (
    SELECT personid, sum(minutes) AS minutes, sum(coalesce(points, 0)) AS points,
        sum(coalesce(assists, 0)) AS assists
    FROM appearance GROUP BY personid
)
SELECT playing_positions, home_country, count(*) AS player_count,
    avg(height_cm) FILTER (isfinite(height_cm) AND height_cm > 0) AS avg_height_cm,
    avg(weight_kg) FILTER (isfinite(weight_kg) AND weight_kg > 0) AS avg_weight_kg,
    coalesce(sum(minutes), 0) AS total_minutes,
    36 * sum(points) / sum(minutes) AS points_per_36, 36 * sum(assists) / sum(minutes) AS assists_per_36
FROM current_player LEFT JOIN produced USING (personid) GROUP BY ALL
