WITH files AS (
    SELECT table_name, dwh_date, string_split(arg_min(header_line, row_id), ',') AS spellings,
        row_number() OVER (PARTITION BY table_name ORDER BY dwh_date) AS delivery
    FROM export_record GROUP BY table_name, dwh_date
),
named AS (
    SELECT table_name, delivery, lower(spelling) AS column_name, arg_min(spelling, place) AS name,
        min(place)::INTEGER AS first_place
    FROM (SELECT *, unnest(spellings) AS spelling, generate_subscripts(spellings, 1) AS place FROM files)
    GROUP BY ALL
)
SELECT table_name, dwh_date, column_name,
    CASE WHEN was.name IS NULL THEN 'added' WHEN now.name IS NULL THEN 'dropped'
        WHEN was.first_place <> now.first_place THEN 'moved' WHEN was.name <> now.name THEN 'recased'
    END AS change_type,
    was.name AS old_name, was.first_place AS old_position, now.name AS new_name, now.first_place AS new_position
FROM named AS now
FULL JOIN (SELECT * REPLACE (delivery + 1 AS delivery) FROM named) AS was USING (table_name, delivery, column_name)
JOIN files USING (table_name, delivery)
WHERE delivery > 1 AND change_type IS NOT NULL
