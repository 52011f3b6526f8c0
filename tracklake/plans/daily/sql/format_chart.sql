-- Without ingestion_time_utc, which is the instant of the run.
SELECT * EXCLUDE (record_id, landed_at, track_key, artist_key) FROM flat_chart
