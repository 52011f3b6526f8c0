-- Without doc_id, which is a digest of the artist's id and name.
WITH previous AS (
    SELECT days.run_date, artist_id, artist_name, track_count
    FROM artist_track_counts AS counts JOIN catalog_days AS days ON days.previous_date = counts.run_date
), upserts AS (
    SELECT * FROM artist_track_counts EXCEPT SELECT * FROM previous
), deletes AS (
    SELECT * EXCLUDE (track_count) FROM previous EXCEPT SELECT * EXCLUDE (track_count) FROM artist_track_counts
)
SELECT run_date, artist_id, artist_name, 'upsert' AS action, track_count FROM upserts
UNION ALL
SELECT run_date, artist_id, artist_name, 'delete', NULL FROM deletes
