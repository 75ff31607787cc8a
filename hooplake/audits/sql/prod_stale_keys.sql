SELECT entity, pk AS key_value, min(dwh_date) AS first_seen, max(dwh_date) AS last_seen, count(*) AS dates_seen,
    (max(max(dwh_date)) OVER (PARTITION BY entity) - max(dwh_date))::INTEGER AS days_stale
FROM staged_key GROUP BY entity, pk QUALIFY days_stale > 0
