-- Only three of the history tables number their rows.
WITH lines AS (
    SELECT table_name, dwh_date, row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS place
    FROM (SELECT *, unnest(regexp_split_to_array(record_text, '[\r\n]')) AS line FROM export_record)
    WHERE regexp_matches(line, '\S')
)
SELECT lower(regexp_replace(table_name, '(.)([A-Z])', '\1_\2')) AS table_name, dwh_date, count(*) AS row_count,
    min(place) FILTER (lines.table_name NOT LIKE 'Team%') AS first_row_id,
    max(place) FILTER (lines.table_name NOT LIKE 'Team%') AS last_row_id
FROM lines GROUP BY lines.table_name, dwh_date
