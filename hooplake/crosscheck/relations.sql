-- Views that several statements share. Each may use those above it.

CREATE VIEW current_line AS
SELECT
    personid, gameid, teamid, dwh_date,
    win IS NOT DISTINCT FROM '1' AS is_win, as_number(numminutes) AS minutes,
    as_count(points) AS points, as_count(assists) AS assists,
    as_count(blocks) AS blocks, as_count(steals) AS steals,
    as_count(fieldgoalsattempted) AS shots, as_count(fieldgoalsmade) AS shots_made,
    as_count(threepointersattempted) AS threes, as_count(threepointersmade) AS threes_made,
    as_count(reboundsdefensive) AS defensive, as_count(reboundsoffensive) AS offensive,
    as_count(freethrowsattempted) AS free_throws, as_count(turnovers) AS turnovers,
    coalesce(defensive, 0)::BIGINT + coalesce(offensive, 0) AS rebounds
FROM (
    SELECT * FROM player_statistics WHERE personid IS NOT NULL AND gameid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY personid, gameid ORDER BY dwh_date DESC, row_id DESC) = 1
);

CREATE VIEW appearance AS SELECT * FROM current_line WHERE isfinite(minutes) AND minutes > 0;

CREATE VIEW current_game AS
SELECT
    gameid, as_date(gamedate) AS game_date, year(game_date - INTERVAL 7 MONTH)::INTEGER AS season,
    gametype, hometeamid, awayteamid, as_count(attendance) AS attendance,
    as_count(homescore) AS homescore, as_count(awayscore) AS awayscore, dwh_date
FROM games WHERE gameid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gameid ORDER BY dwh_date DESC, row_id DESC) = 1;

CREATE VIEW game_result AS
SELECT * FROM current_game WHERE game_date IS NOT NULL AND hometeamid <> awayteamid AND homescore <> awayscore;

CREATE VIEW game_side AS
SELECT gameid, game_date, season, gametype, 'home' AS side, hometeamid AS teamid,
    homescore AS scored, awayscore AS conceded
FROM current_game
UNION ALL
SELECT gameid, game_date, season, gametype, 'away', awayteamid, awayscore, homescore FROM current_game;

CREATE VIEW dated_appearance AS
SELECT appearance.*, game_date, season, gametype
FROM appearance JOIN current_game USING (gameid) WHERE game_date IS NOT NULL;

CREATE VIEW current_player_row AS
SELECT * FROM players WHERE personid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY personid ORDER BY dwh_date DESC, row_id DESC) = 1;

CREATE VIEW current_player AS SELECT *, player_number AS personid FROM staged_players(current_player_row);

CREATE VIEW named_team AS
SELECT teamid, teamname, teamcity, game_date
FROM team_statistics AS t LEFT JOIN current_game USING (gameid) WHERE teamid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY teamid
    ORDER BY game_date DESC NULLS LAST, t.dwh_date DESC, teamname NULLS LAST, teamcity NULLS LAST
) = 1;

CREATE VIEW team_era AS
SELECT * FROM team_histories QUALIFY dwh_date = max(dwh_date) OVER (PARTITION BY teamid);

-- Every staged row of every run date, with its values but for the run date as one text.
CREATE VIEW staged_row AS
SELECT 'team' AS entity, pk, dwh_date, struct_update(s, dwh_date := NULL)::VARCHAR AS content
FROM staged_teams(team_statistics) AS s
UNION ALL
SELECT 'game', pk, dwh_date, struct_update(s, dwh_date := NULL)::VARCHAR FROM staged_games(games) AS s
UNION ALL
SELECT 'game_stat', pk, dwh_date, struct_update(s, dwh_date := NULL)::VARCHAR
FROM staged_lines(player_statistics) AS s
UNION ALL
SELECT 'player', pk, dwh_date, struct_update(s, dwh_date := NULL)::VARCHAR FROM staged_players(players) AS s;

CREATE VIEW staged_key AS
SELECT entity, pk, dwh_date, count(*) AS n, list(DISTINCT content) AS contents,
    min(dwh_date) OVER (PARTITION BY entity, pk) AS first_date
FROM staged_row GROUP BY entity, pk, dwh_date;

CREATE VIEW export_record AS
SELECT * FROM (
    SELECT *, file_path[18:-5] AS table_name, try_strptime(file_path[9:16], '%Y%m%d')::DATE AS dwh_date,
        string_split(lower(header_line), ',') AS names
    FROM landing_records
    WHERE regexp_full_match(
        file_path, 'landing/\d{8}/(Games|Players|TeamStatistics|TeamHistories|PlayerStatistics)\.csv')
) WHERE dwh_date IS NOT NULL;

CREATE VIEW complete_date AS
SELECT dwh_date, dwh_date = min(dwh_date) OVER () AS is_first, dwh_date = max(dwh_date) OVER () AS is_last
FROM export_record GROUP BY dwh_date HAVING count(DISTINCT table_name) = 5;

CREATE VIEW checked_request AS
SELECT *, CASE
    WHEN date_text IS NULL OR date_text = '' THEN 'missing_date'
    WHEN run_date IS NULL THEN 'bad_date'
    WHEN files_found = 0 THEN 'no_files'
    WHEN files_found < 5 THEN 'incomplete'
    ELSE 'ready'
END AS status
FROM (
    SELECT *, if(run_date IS NULL, NULL,
        (SELECT count(DISTINCT table_name) FROM export_record WHERE dwh_date = run_date))::INTEGER AS files_found
    FROM (
        SELECT *, if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d'), try_cast(date_text AS DATE), NULL) AS run_date
        FROM run_requests
    )
);

-- Each line of each export file, as a map from its header's names to its fields.
CREATE VIEW landed_row AS
SELECT table_name, dwh_date, map(names, list_resize(lenient_fields(line), len(names))) AS cell
FROM (SELECT *, unnest(regexp_split_to_array(record_text, '[\r\n]')) AS line FROM export_record)
WHERE regexp_matches(line, '\S');

CREATE VIEW landed_team AS
SELECT cell.teamid, cell.teamname, cell.teamcity, dwh_date FROM landed_row WHERE table_name = 'TeamStatistics';

CREATE VIEW landed_game AS
SELECT cell.gameid, cell.gamedate, cell.hometeamid, cell.awayteamid, cell.gametype, cell.attendance, dwh_date
FROM landed_row WHERE table_name = 'Games';

CREATE VIEW landed_player AS
SELECT cell.personid, cell.firstname, cell.lastname, cell.birthdate, cell.country, cell.height,
    cell.bodyweight, cell.guard, cell.forward, cell.center, dwh_date
FROM landed_row WHERE table_name = 'Players';

CREATE VIEW landed_line AS
SELECT cell.personid, cell.gameid, cell.teamid, cell.win, cell.numminutes, cell.points, cell.assists,
    cell.blocks, cell.steals, cell.fieldgoalsattempted, cell.fieldgoalsmade, cell.threepointersattempted,
    cell.threepointersmade, cell.freethrowsattempted, cell.freethrowsmade, cell.reboundsdefensive,
    cell.reboundsoffensive, cell.foulspersonal, cell.turnovers, cell.remark, dwh_date
FROM landed_row WHERE table_name = 'PlayerStatistics';
