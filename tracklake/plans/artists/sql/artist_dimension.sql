WITH credits AS (
    SELECT
        run_date, landed_at, record_id, track_id, album_id,
        generate_subscripts(artists, 1) AS place,
        unnest(artists).id AS artist_id,
        unnest(artists).name AS spelling
    FROM flat_catalog
), placed AS (
    SELECT *, min(place) OVER (PARTITION BY artist_id, track_id) AS best_place FROM credits WHERE artist_id IS NOT NULL
)
SELECT
    artist_id,
    first(spelling ORDER BY spelling IS NULL, run_date DESC, landed_at DESC, record_id DESC, place) AS artist_name,
    count(DISTINCT spelling) AS name_count,
    count(DISTINCT track_id) FILTER (best_place = 1) AS lead_tracks,
    count(DISTINCT track_id) FILTER (best_place > 1) AS guest_tracks,
    count(DISTINCT album_id) AS album_count,
    min(run_date) AS first_seen,
    max(run_date) AS last_seen
FROM placed
GROUP BY artist_id
