-- Without processed_at_utc, which is the instant of the run.
SELECT run_date, artist_id, artist_name, count(DISTINCT track_id) AS track_count
FROM flat_catalog
GROUP BY run_date, artist_id, artist_name
