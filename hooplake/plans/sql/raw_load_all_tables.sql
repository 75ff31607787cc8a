WITH named AS (
    SELECT DISTINCT table_name, dwh_date, unnest(names) AS column_name
    FROM export_record JOIN complete_date USING (dwh_date) WHERE is_last
)
SELECT table_name, column_name, count(cell) AS row_count, count(cell[column_name]) AS filled_count,
    coalesce(sum(length(cell[column_name])), 0)::BIGINT AS total_chars, dwh_date
FROM named LEFT JOIN landed_row USING (table_name, dwh_date) GROUP BY ALL
