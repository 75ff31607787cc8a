WITH delivery AS (SELECT DISTINCT entity, dwh_date FROM staged_key),
stored AS (
    SELECT d.entity, d.dwh_date, k.pk, arg_min(k.n, k.dwh_date) AS copies, arg_max(k.contents, k.dwh_date) AS held
    FROM delivery AS d JOIN staged_key AS k ON k.entity = d.entity AND k.dwh_date < d.dwh_date
    WHERE k.n = 1 OR k.dwh_date = k.first_date GROUP BY ALL
)
SELECT entity, dwh_date,
    count(*) FILTER (held IS NULL) AS inserted_keys,
    count(*) FILTER (n = 1 AND held <> contents) AS changed_keys,
    count(*) FILTER (n = 1 AND held = contents) AS unchanged_keys,
    count(*) FILTER (n > 1 AND held IS NOT NULL) AS ambiguous_keys,
    count(*) FILTER (n IS NULL) AS untouched_keys,
    sum(coalesce(copies, n))::BIGINT AS rows_after
FROM stored FULL JOIN staged_key USING (entity, dwh_date, pk) GROUP BY ALL
