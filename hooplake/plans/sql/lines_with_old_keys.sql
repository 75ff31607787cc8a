SELECT personid, gameid, old_id, count(*) OVER (PARTITION BY old_id) > 1 AS was_shared, points, dwh_date
FROM (SELECT *, text_hash(personid || ':' || gameid) AS old_id FROM current_line)
