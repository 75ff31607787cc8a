SELECT personid, count(*) AS line_count, count(*) FILTER (is_win) AS wins,
    sum(coalesce(points, 0))::BIGINT AS points, sum(coalesce(assists, 0))::BIGINT AS assists,
    max(dwh_date) AS last_update
FROM current_line GROUP BY personid
