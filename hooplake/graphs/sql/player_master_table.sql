WITH RECURSIVE ids AS (
    SELECT personid, if(regexp_full_match(personid, ' *[0-9]+(\.0)? *'),
        ltrim(regexp_extract(personid, '[0-9]+'), '0'), NULL) AS number
    FROM (SELECT personid FROM current_player UNION SELECT personid FROM current_line)
),
named AS (
    SELECT personid, birth_date, lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS name FROM current_player
),
pairs AS (
    SELECT a.personid AS one, b.personid AS other, string_split(a.name, '') AS x, string_split(b.name, '') AS y
    FROM named AS a JOIN named AS b USING (birth_date) WHERE abs(length(a.name) - length(b.name)) <= 1
),
links AS (
    -- One edit apart: the common beginning and the common ending leave at most one character of the longer name.
    SELECT one, other FROM pairs WHERE x = y OR greatest(len(x), len(y)) + 1 <=
        list_position(list_zip(x, y).apply(lambda p: p[1] IS DISTINCT FROM p[2]), true)
        + list_position(list_zip(list_reverse(x), list_reverse(y)).apply(lambda p: p[1] IS DISTINCT FROM p[2]), true)
    UNION SELECT a.personid, b.personid FROM ids AS a JOIN ids AS b USING (number)
),
reach(personid, reached) AS (
    SELECT personid, personid FROM ids UNION SELECT personid, other FROM reach JOIN links ON one = reached
),
masters AS (
    SELECT personid, first(reached ORDER BY length(reached), reached) AS master_id
    FROM reach WHERE personid <> '' AND reached <> '' GROUP BY personid
),
lines AS (
    SELECT master_id, as_count(points) AS scored FROM player_statistics JOIN masters USING (personid)
    WHERE gameid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY master_id, gameid ORDER BY dwh_date DESC, row_id DESC) = 1
),
people AS (
    SELECT master_id, count(*) AS id_count,
        arg_max(COLUMNS('^(full_name|birth_date|home_country|height_inches|weight_pound)$'), (dwh_date, row_id))
    FROM masters LEFT JOIN current_player USING (personid)
    LEFT JOIN (SELECT personid, row_id FROM current_player_row) USING (personid) GROUP BY master_id
)
SELECT people.*, count(lines.master_id) AS line_count, coalesce(sum(scored), 0)::BIGINT AS points
FROM people LEFT JOIN lines USING (master_id) GROUP BY ALL
