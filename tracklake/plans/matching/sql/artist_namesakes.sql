WITH charted AS (
    SELECT DISTINCT track_key, artist_key, true AS has_charted FROM chart_song_rows
)
SELECT
    artist_key, artist_id,
    count(DISTINCT track_key) AS song_count,
    count(DISTINCT track_key) FILTER (has_charted) AS charted_songs,
    count(*) OVER (PARTITION BY artist_key) AS artists_with_name
FROM catalog_song_rows LEFT JOIN charted USING (track_key, artist_key)
WHERE artist_id IS NOT NULL
GROUP BY artist_key, artist_id
QUALIFY artists_with_name > 1
