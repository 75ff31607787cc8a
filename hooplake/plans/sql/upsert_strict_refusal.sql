-- Each step of the recursion tries the next run date against the keys stored so far.
WITH RECURSIVE delivery AS (
    SELECT entity, dwh_date, row_number() OVER (PARTITION BY entity ORDER BY dwh_date) AS step,
        sum(n)::BIGINT AS staged_rows
    FROM staged_key GROUP BY entity, dwh_date
),
offered AS (SELECT entity, step, pk, n FROM staged_key JOIN delivery USING (entity, dwh_date)),
stored AS (
    SELECT entity, step, pk, n, 0::BIGINT AS ambiguous_keys FROM offered WHERE step = 1
    UNION ALL
    SELECT entity, step, pk, coalesce(had, comes), ambiguous_keys FROM (
        SELECT entity, step, pk, max(stored_n) AS had, max(staged_n) AS comes,
            count(*) FILTER (had > 0 AND comes > 1) OVER (PARTITION BY entity) AS ambiguous_keys
        FROM (
            SELECT entity, step + 1 AS step, pk, n AS stored_n, NULL AS staged_n FROM stored
            UNION ALL
            SELECT entity, step, pk, NULL, n FROM offered WHERE (entity, step) IN (SELECT entity, step + 1 FROM stored)
        ) SEMI JOIN delivery USING (entity, step)
        GROUP BY entity, step, pk
    ) WHERE had IS NOT NULL OR ambiguous_keys = 0
)
SELECT entity, dwh_date,
    CASE WHEN step = 1 THEN 'created' WHEN ambiguous_keys > 0 THEN 'refused' ELSE 'merged' END AS outcome,
    staged_rows, ambiguous_keys, sum(n)::BIGINT AS rows_after
FROM delivery JOIN stored USING (entity, step) GROUP BY ALL
