WITH replies AS (
    SELECT 'chart' AS feed, fetched_at, attempt, http_status, document FROM judged_chart_responses
    UNION ALL
    SELECT 'catalog', fetched_at, attempt, http_status, document FROM judged_catalog_responses
)
SELECT
    feed,
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
    count(*) AS response_count,
    count(*) - count(document) AS failed_count,
    count(*) FILTER (http_status = 429) AS throttled_count,
    count(*) FILTER (attempt > 1) AS retry_count
FROM replies
GROUP BY feed, window_start
