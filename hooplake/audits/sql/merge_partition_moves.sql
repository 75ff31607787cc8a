WITH applied AS (SELECT * FROM staged_key WHERE entity = 'game_stat' AND (n = 1 OR dwh_date = first_date))
SELECT later.dwh_date AS to_date, earlier.dwh_date AS from_date, sum(inserted.n)::BIGINT AS row_count
FROM applied AS later
JOIN applied AS inserted ON inserted.pk = later.pk AND inserted.dwh_date = later.first_date
ASOF LEFT JOIN applied AS earlier ON earlier.pk = later.pk AND later.dwh_date > earlier.dwh_date
GROUP BY ALL
