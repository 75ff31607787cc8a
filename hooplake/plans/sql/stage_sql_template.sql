SELECT DISTINCT text_hash(teamid) AS team_id, teamid AS team_number, teamcity AS team_city,
    teamname AS team_name, league, as_count(seasonfounded) AS first_season,
    as_count(seasonactivetill) AS last_season, dwh_date
FROM team_histories WHERE dwh_date = (SELECT max(dwh_date) FROM team_histories)
