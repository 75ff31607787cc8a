WITH ends AS (
    SELECT unnest([min(dwh_date), max(dwh_date)]) FROM export_record WHERE table_name = 'PlayerStatistics'
),
runs AS (SELECT *, dwh_date AS run FROM staged_lines(landed_line) WHERE dwh_date IN (FROM ends))
SELECT * FROM merged(runs)
