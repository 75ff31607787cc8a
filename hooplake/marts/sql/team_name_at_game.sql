WITH era AS (SELECT *, as_count(seasonfounded) AS opens, as_count(seasonactivetill) AS closes FROM team_era)
SELECT gameid, side, s.teamid, season, teamname AS team_name, teamcity AS team_city, league
FROM game_side AS s
LEFT JOIN era ON era.teamid = s.teamid AND opens <= season AND (closes IS NULL OR season <= closes)
QUALIFY row_number() OVER (
    PARTITION BY gameid, side ORDER BY opens DESC, teamname NULLS LAST, teamcity NULLS LAST, league NULLS LAST
) = 1
