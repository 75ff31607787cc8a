WITH runs AS (SELECT * REPLACE (player_number AS pk), dwh_date AS run FROM staged_players(players))
SELECT * FROM merged(runs)
