-- How raw text is read and hashed, spelled out without the help of Spark.

CREATE MACRO as_number(arg) AS try_cast(regexp_replace(regexp_extract(
    arg, '^\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|Infinity))\s*$', 1
), '[dDfF]$', '') AS DOUBLE);

CREATE MACRO as_count(arg) AS try_cast(trunc(as_number(arg)) AS INTEGER);

CREATE MACRO as_date(arg) AS CASE
    WHEN regexp_matches(arg, '^\s*\d{4}(-\d\d?(-\d\d?([ T](?s:.*))?)?)?\s*$')
    THEN try_strptime(regexp_extract(arg, '[\d-]+'), ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
END;

CREATE MACRO as_flag(arg) AS CASE
    WHEN regexp_matches(arg, '(?i)^\s*(t|true|y|yes|1)\s*$') THEN true
    WHEN regexp_matches(arg, '(?i)^\s*(f|false|n|no|0)\s*$') THEN false
END;

-- Half up on the shortest decimal form of the double.
CREATE MACRO two_decimals(arg) AS coalesce(
    round(try_cast(CAST(arg AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE, arg
);

-- Signed 32-bit Murmur3 with seed 42. Each byte after the last whole word is mixed in as a
-- sign-extended word of its own. One-element lists give a name to a value that is used twice.
CREATE MACRO text_hash(arg) AS coalesce([hex(encode(arg))]
    .apply(lambda digits: range(length(digits) // 2).apply(
        lambda i: ('0x' || substr(digits, 2 * i + 1, 2))::UBIGINT))
    .apply(lambda bytes: xor(len(bytes)::UBIGINT, list_concat(
            range(len(bytes) // 4).apply(lambda i: bytes[4 * i + 1] + bytes[4 * i + 2] * 256
                + bytes[4 * i + 3] * 65536 + bytes[4 * i + 4] * 16777216),
            bytes[len(bytes) // 4 * 4 + 1:].apply(lambda b: if(b < 128, b, b + 4294967040::UBIGINT)))
        .apply(lambda word: word * 3432918353::UBIGINT % 4294967296::UBIGINT)
        .apply(lambda word: (word * 32768 + word // 131072) % 4294967296::UBIGINT
            * 461845907 % 4294967296::UBIGINT)
        .reduce(lambda h, word: ((xor(h, word) * 8192 + xor(h, word) // 524288) * 5
            + 3864292196::UBIGINT) % 4294967296::UBIGINT, 42::UBIGINT)))
    .apply(lambda h: xor(h, h // 65536) * 2246822507::UBIGINT % 4294967296::UBIGINT)
    .apply(lambda h: xor(h, h // 8192) * 3266489909::UBIGINT % 4294967296::UBIGINT)
    .apply(lambda h: ((xor(h, h // 65536)::BIGINT + 2147483648) % 4294967296 - 2147483648)::INTEGER)
    [1], 42);

-- The fields of one CSV line under the lenient rules, with null for an empty one.
CREATE MACRO lenient_fields(arg) AS regexp_extract_all(',' || arg, ',("(?:\\.|""|[^"])*"?|[^,]*)', 1)
    .apply(lambda field: nullif(CASE
        WHEN regexp_full_match(field, '"(\\.|[^"\\])*"?')
        THEN regexp_replace(regexp_extract(field, '^"((?:\\.|[^"\\])*)', 1), '\\(["\\])', '\1', 'g')
        ELSE field
    END, ''));

-- The fields of one CSV record under standard quoting.
CREATE MACRO standard_fields(arg) AS regexp_extract_all(',' || arg, ',("(?:""|[^"])*"|[^,]*)', 1)
    .apply(lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''));

-- The staged form of a raw relation. Each also gives its primary key the name pk.
CREATE MACRO staged_teams(arg) AS SELECT DISTINCT
    teamid AS team_number, text_hash(teamid) AS team_id, teamname AS team_name, teamcity AS team_city,
    dwh_date, team_id AS pk
FROM arg;

CREATE MACRO staged_games(arg) AS SELECT
    text_hash(gameid) AS game_id, as_date(gamedate) AS game_date,
    text_hash(hometeamid) AS home_team_id, text_hash(awayteamid) AS away_team_id,
    gametype AS game_type, as_count(attendance) AS attendance, dwh_date, game_id AS pk
FROM arg;

CREATE MACRO staged_lines(arg) AS SELECT
    text_hash(personid || ':' || gameid) AS id,
    text_hash(personid) AS player_id, text_hash(gameid) AS game_id,
    win IS NOT DISTINCT FROM '1' AS is_win, as_number(numminutes) AS played_minutes,
    as_count(points) AS points, as_count(assists) AS assists,
    as_count(blocks) AS blocks, as_count(steals) AS steals,
    as_count(fieldgoalsattempted) AS score_attempts, as_count(fieldgoalsmade) AS score_mades,
    as_count(threepointersattempted) AS three_points_attempts,
    as_count(threepointersmade) AS three_points_made,
    as_count(freethrowsattempted) AS free_throw_attempts, as_count(freethrowsmade) AS free_throw_made,
    as_count(reboundsdefensive) AS defence_rebounds, as_count(reboundsoffensive) AS offense_rebounds,
    as_count(foulspersonal) AS fouls, as_count(turnovers) AS turnovers, dwh_date, id AS pk
FROM arg;

CREATE MACRO staged_players(arg) AS SELECT
    text_hash(personid) AS player_id, personid AS player_number,
    firstname AS first_name, lastname AS last_name, firstname || ' ' || lastname AS full_name,
    as_date(birthdate) AS birth_date, country AS home_country, as_number(height) AS height_inches,
    try_cast(floor(height_inches / 12) AS BIGINT) || ',' || try_cast(trunc(height_inches % 12) AS BIGINT)
        AS height_foot_inches,
    two_decimals(height_inches * 2.54) AS height_cm,
    as_number(bodyweight) AS weight_pound, two_decimals(weight_pound * 0.45359237) AS weight_kg,
    as_flag(guard) AS is_guard, as_flag(forward) AS is_forward, as_flag(center) AS is_center,
    ltrim(if(guard = 'True', ',guard', '') || if(forward = 'True', ',forward', '')
        || if(center = 'True', ',center', ''), ',') AS playing_positions,
    dwh_date, player_id AS pk
FROM arg;

-- The production table after merging a relation of staged rows on pk, in order of its column run.
CREATE MACRO merged(arg) AS
    WITH sent AS (SELECT pk, run, count(*) AS n FROM arg GROUP BY ALL),
    fate AS (
        SELECT pk, min(run) AS first_run, arg_min(n, run) AS copies, max(run) FILTER (n = 1) AS single_run
        FROM sent GROUP BY pk
    )
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT s.* EXCLUDE (pk, run), unnest(range(if(s.run = single_run, copies, 1))) AS copy_no
        FROM arg AS s LEFT JOIN fate ON s.pk = fate.pk
        WHERE s.pk IS NULL OR s.run = coalesce(single_run, first_run)
    );
