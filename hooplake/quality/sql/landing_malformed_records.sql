WITH checked AS (
    SELECT *, len(regexp_extract_all(',' || record_text, ',("[^"]*"|[^,]*)'))::INTEGER AS fields, CASE
        WHEN regexp_full_match(record_text, ' *') THEN 'blank'
        WHEN regexp_matches(record_text, '[\r\n]') THEN 'line_break'
        WHEN NOT regexp_full_match(',' || record_text, '(,("[^"]*"|[^,"]*))+') THEN 'inner_quote'
        WHEN fields < len(names) THEN 'short'
        WHEN fields > len(names) THEN 'long'
    END AS problem
    FROM export_record
)
SELECT row_id, file_path, problem, if(problem IN ('short', 'long'), fields, NULL) AS field_count, record_text
FROM checked WHERE problem IS NOT NULL
