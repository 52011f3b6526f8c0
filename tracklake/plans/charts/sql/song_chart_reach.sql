SELECT
    run_date,
    lower(trim(track_name, ' ')) AS track_key,
    lower(trim(artist_name, ' ')) AS artist_key,
    count(DISTINCT chart_name) AS chart_count,
    min(item_no) AS best_place,
    first(chart_name ORDER BY item_no, chart_name) AS best_chart
FROM land_chart
WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
GROUP BY run_date, track_key, artist_key
