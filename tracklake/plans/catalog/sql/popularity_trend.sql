WITH rated AS (
    SELECT track_id, run_date, popularity
    FROM flat_catalog
    WHERE track_id IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, run_date ORDER BY landed_at DESC, record_id DESC) = 1
)
SELECT
    today.*,
    avg(past.popularity) AS avg_7d,
    count(*)::INT AS days_7d,
    try_cast(today.popularity::HUGEINT - week_ago.popularity AS BIGINT) AS change_7d
FROM rated AS today
JOIN rated AS past ON past.track_id = today.track_id AND past.run_date BETWEEN today.run_date - 6 AND today.run_date
LEFT JOIN rated AS week_ago ON week_ago.track_id = today.track_id AND week_ago.run_date = today.run_date - 7
GROUP BY today.track_id, today.run_date, today.popularity, week_ago.popularity
