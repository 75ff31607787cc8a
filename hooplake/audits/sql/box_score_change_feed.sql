WITH versions AS (
    SELECT * EXCLUDE (row_id, teamid, win, remark) FROM player_statistics
    WHERE personid IS NOT NULL AND gameid IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY personid, gameid, dwh_date)
),
figures AS (
    SELECT *, if(column_name = 'numminutes', as_number(written), as_count(written)) AS figure
    FROM versions UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (personid, gameid, dwh_date))))
)
SELECT personid, gameid, dwh_date, column_name, lag(dwh_date) OVER line AS previous_date,
    lag(figure) OVER line AS old_value, figure AS new_value
FROM figures WINDOW line AS (PARTITION BY personid, gameid, column_name ORDER BY dwh_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
