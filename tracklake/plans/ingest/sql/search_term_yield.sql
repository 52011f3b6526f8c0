WITH items AS (
    SELECT *, count(DISTINCT search_term) OVER (PARTITION BY run_date, track_id) AS finders FROM land_catalog
)
SELECT
    run_date, search_term, reported_total,
    count(item_no) AS item_count,
    count(DISTINCT track_id) AS track_count,
    count(DISTINCT track_id) FILTER (finders = 1) AS exclusive_tracks
FROM landed_fetches LEFT JOIN items USING (run_date, search_term)
GROUP BY run_date, search_term, reported_total
