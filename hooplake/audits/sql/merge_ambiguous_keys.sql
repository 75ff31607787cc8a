SELECT entity, dwh_date, pk AS key_value, n AS staged_rows, len(contents) AS distinct_rows, first_date
FROM staged_key WHERE n > 1 AND dwh_date > first_date
