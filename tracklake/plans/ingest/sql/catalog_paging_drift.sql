WITH pages AS (
    SELECT *, document -> '$.tracks.total' AS stated
    FROM needed_requests JOIN landed_fetches USING (run_date, search_term, attempt)
    WHERE page_limit = 50
), totals AS (
    SELECT
        run_date, search_term, reported_total, page_count,
        list(if(json_type(stated) LIKE '%BIGINT', try_cast(stated AS BIGINT), NULL)) || [reported_total] AS seen
    FROM pages
    GROUP BY run_date, search_term, reported_total, page_count
), repeats AS (
    SELECT run_date, search_term, track_id
    FROM land_catalog
    GROUP BY run_date, search_term, track_id
    HAVING count(DISTINCT page_offset) > 1
)
SELECT
    run_date, search_term, reported_total, page_count,
    list_min(seen) AS least_total,
    list_max(seen) AS greatest_total,
    count(track_id) AS repeated_tracks,
    least_total < greatest_total OR repeated_tracks > 0 AS has_shifted
FROM totals LEFT JOIN repeats USING (run_date, search_term)
GROUP BY run_date, search_term, reported_total, page_count, seen
