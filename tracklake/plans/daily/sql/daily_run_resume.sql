WITH days AS (
    SELECT run_date FROM chart_responses UNION SELECT run_date FROM catalog_responses
), tasks AS (
    SELECT run_date, unnest([
        'land_chart', 'land_catalog', 'format_chart', 'format_catalog',
        'artist_track_counts', 'hot_tracks', 'export_search_docs'
    ]) AS task
    FROM days
), outputs AS (
    SELECT run_date, unnest(['land_chart', 'format_chart']) AS task FROM chart_entries
    UNION ALL
    SELECT run_date, unnest(['land_catalog', 'format_catalog']) FROM catalog_items
    UNION ALL
    SELECT run_date, unnest([if(index_name = 'hot_tracks', index_name, 'artist_track_counts'), 'export_search_docs'])
    FROM daily_run
)
SELECT run_date, task, count(outputs.task) AS row_count, task NOT IN ('hot_tracks', 'export_search_docs') AS reused
FROM tasks LEFT JOIN outputs USING (run_date, task)
GROUP BY run_date, task
