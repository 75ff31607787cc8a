WITH cells AS (
    SELECT column_name, dwh_date, as_count(written) AS figure
    FROM (SELECT * EXCLUDE (row_id, personid, gameid, teamid, win, remark) FROM player_statistics)
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (dwh_date))))
),
bins AS (
    SELECT column_name, d.dwh_date,
        rpad(regexp_extract(figure::VARCHAR, '-?\d\d?'), length(figure::VARCHAR)::INT, '0') AS bin,
        count(*) FILTER (cells.dwh_date = d.dwh_date) AS now, count(*) - now AS before
    FROM (SELECT DISTINCT dwh_date FROM player_statistics) AS d JOIN cells ON cells.dwh_date <= d.dwh_date
    GROUP BY 1, 2, 3
),
sizes AS (
    SELECT column_name, dwh_date, sum(now)::BIGINT AS row_count, sum(before)::BIGINT AS earlier_rows
    FROM bins GROUP BY ALL
)
SELECT column_name, dwh_date, row_count, earlier_rows, sum(abs(now / row_count - before / earlier_rows)) / 2 AS drift
FROM bins JOIN sizes USING (column_name, dwh_date) WHERE earlier_rows > 0 GROUP BY ALL
