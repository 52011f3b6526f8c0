WITH spans AS (
    SELECT track_id, min(run_date) AS first_seen, max(run_date) AS last_seen FROM flat_catalog GROUP BY track_id
)
SELECT track_id, record_id, track_name, artist_id, artist_name, album_id, popularity, first_seen, last_seen
FROM current_tracks JOIN spans USING (track_id)
