WITH files AS (SELECT dwh_date, table_name, count(*) AS records FROM export_record GROUP BY ALL),
expected AS (
    SELECT stamp::DATE AS dwh_date,
        unnest(['Games', 'Players', 'TeamStatistics', 'TeamHistories', 'PlayerStatistics']) AS table_name
    FROM (SELECT unnest(generate_series(min(dwh_date), max(dwh_date), INTERVAL 1 DAY)) AS stamp FROM files)
)
SELECT e.dwh_date, e.table_name, coalesce(own.records, 0) AS record_count, earlier.records AS previous_count,
    e.dwh_date IN (SELECT dwh_date FROM complete_date) AS is_complete
FROM expected AS e
LEFT JOIN files AS own ON own.table_name = e.table_name AND own.dwh_date = e.dwh_date
ASOF LEFT JOIN files AS earlier ON earlier.table_name = e.table_name AND e.dwh_date > earlier.dwh_date
