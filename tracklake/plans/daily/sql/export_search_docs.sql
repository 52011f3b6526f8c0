-- Without import_timestamp, which is the instant of the export, and without each document's text.
SELECT run_date, 'artist_track_count_metrics' AS index_name, * EXCLUDE (run_date) FROM artist_track_counts
UNION ALL BY NAME
SELECT 'hot_tracks' AS index_name, * FROM hot_tracks
