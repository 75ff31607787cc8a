SELECT entity, pk AS key_value, first_date, n AS stored_rows, len(contents) AS distinct_rows
FROM staged_key WHERE n > 1 AND dwh_date = first_date
