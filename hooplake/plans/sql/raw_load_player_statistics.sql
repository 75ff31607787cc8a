SELECT * FROM landed_line
WHERE dwh_date = (SELECT max(dwh_date) FROM export_record WHERE table_name = 'PlayerStatistics')
