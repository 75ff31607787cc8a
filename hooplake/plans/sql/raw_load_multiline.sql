SELECT cell.personid, cell.firstname, cell.lastname, cell.birthdate, cell.country, cell.height,
    cell.bodyweight, cell.guard, cell.forward, cell.center, dwh_date
FROM (
    SELECT dwh_date, map(names, list_resize(standard_fields(record_text), len(names))) AS cell
    FROM export_record WHERE table_name = 'Players' AND regexp_matches(record_text, '\S')
)
