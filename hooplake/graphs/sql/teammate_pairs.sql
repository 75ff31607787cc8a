WITH played AS (SELECT * FROM appearance WHERE personid NOT IN ('0', ''))
SELECT a.personid AS person_a, b.personid AS person_b, count(*) AS games_together,
    count(*) FILTER (a.is_win AND b.is_win) AS wins_together,
    sum(coalesce(a.points, 0)::BIGINT + coalesce(b.points, 0))::BIGINT AS points_together
FROM played AS a JOIN played AS b USING (gameid, teamid)
WHERE a.personid < b.personid
GROUP BY ALL
