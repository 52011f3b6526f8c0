SELECT run_date, artist_id, artist_name, count(DISTINCT track_id) AS track_count, max(landed_at) AS last_landed_at
FROM flat_catalog
GROUP BY run_date, artist_id, artist_name
