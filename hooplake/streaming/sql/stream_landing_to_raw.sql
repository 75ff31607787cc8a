SELECT table_name, dwh_date, count(*) AS row_count, sum(list_count(map_values(cell)))::BIGINT AS filled_count
FROM landed_row GROUP BY ALL
