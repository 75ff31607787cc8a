WITH counted AS (
    SELECT row_id, personid, gameid, dwh_date, as_number(numminutes) AS minutes, [
        points, fieldgoalsattempted, fieldgoalsmade, threepointersattempted, threepointersmade,
        freethrowsattempted, freethrowsmade, assists, blocks, steals, reboundsdefensive, reboundsoffensive,
        foulspersonal, turnovers
    ].apply(lambda written: as_count(written)::BIGINT) AS n
    FROM player_statistics
)
SELECT row_id, personid, gameid, dwh_date, concat_ws(',',
    if(coalesce(personid, '') = '' OR coalesce(gameid, '') = '', 'no_key', NULL),
    if(list_min(n) < 0, 'negative', NULL),
    if(n[3] > n[2] OR n[5] > n[4] OR n[7] > n[6], 'made_over_attempted', NULL),
    if(n[1] <> 2 * n[3] + n[5] + n[7], 'points_sum', NULL),
    if(isnan(minutes) OR minutes < 0 OR minutes > 70, 'minutes', NULL)
) AS reasons
FROM counted WHERE reasons <> ''
