SELECT entity, dwh_date, sum(n)::BIGINT AS row_count, count(*) AS key_count,
    count(*) FILTER (n > 1) AS repeated_keys, sum(n * pk)::BIGINT AS key_sum
FROM staged_key GROUP BY entity, dwh_date
QUALIFY dwh_date = min(dwh_date) OVER (PARTITION BY entity)
