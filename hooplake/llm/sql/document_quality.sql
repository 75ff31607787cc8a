WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        string_split(whole, chr(10)).filter(lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM phrases WHERE phrase NOTNULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS s(step)
    GROUP BY doc_id
),
stop_words AS (
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word FROM (SELECT unnest(regexp_extract_all('
        the of and to a in is that it for was on with as by be this are at from have or not
        de la le et les des en un une du que est pour qui dans par pas sur au avec
        der die und den von zu das mit sich auf für ist im dem nicht ein eine als
        el y los las del se por con no una su para es al lo como
    ', '\S+')) AS word)
),
stops AS (SELECT doc_id, count(*) AS found FROM placed SEMI JOIN stop_words USING (word) GROUP BY doc_id),
judged AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
        len(words.filter(lambda word: regexp_matches(word, '\pL'))) AS n_letter_words,
        coalesce(found, 0) AS n_stop_words, len(lines) AS n_lines,
        len(lines.filter(lambda line: regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]'))) AS n_bullet_lines,
        len(lines.filter(lambda line: regexp_matches(line, '(\.\.\.|…)[\s\v]*$'))) AS n_ellipsis_lines,
        [
            if(n_words < 50, 'too_short', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words AND n_words > 0, 'symbols', NULL),
            if(10 * n_letter_words < 7 * n_words, 'few_letters', NULL),
            if(50 * n_stop_words < n_words, 'few_stop_words', NULL),
            if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
            if(10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
            if(10 * n_ellipsis_lines > 3 * n_lines, 'ellipsis_lines', NULL)
        ].filter(lambda name: name NOTNULL) AS broken_rules
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, len(broken_rules) = 0 AS kept,
    n_letter_words, n_stop_words, n_lines, n_bullet_lines, n_ellipsis_lines, broken_rules
FROM judged
