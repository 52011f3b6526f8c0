WITH arrivals AS (
    SELECT *, (timezone('UTC', landed_at)::DATE - run_date)::INT AS delay
    FROM (
        SELECT 'chart' AS feed, run_date, record_id, landed_at FROM chart_tracks
        UNION ALL
        SELECT 'catalog', run_date, record_id, landed_at FROM catalog_tracks
    )
), calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM arrivals
), expected AS (
    SELECT unnest(['chart', 'catalog']) AS feed, run_date FROM calendar
)
SELECT
    feed, run_date,
    count(record_id) AS row_count,
    count(record_id) - count(DISTINCT record_id) AS copies,
    count(*) FILTER (delay > 0) AS late_rows,
    max(delay) AS max_delay_days,
    count(record_id) = 0 AS is_missing,
    count(record_id) - lag(count(record_id)) OVER (PARTITION BY feed ORDER BY run_date) AS row_change
FROM expected LEFT JOIN arrivals USING (feed, run_date)
GROUP BY feed, run_date
