WITH songs AS (
    SELECT *, count(*) OVER (PARTITION BY album_id) AS size
    FROM (
        SELECT DISTINCT album_id, track_key, artist_key
        FROM current_tracks
        WHERE album_id IS NOT NULL AND track_key IS NOT NULL AND artist_key IS NOT NULL
    )
    QUALIFY size >= 3
)
SELECT
    a.album_id AS album_a,
    b.album_id AS album_b,
    count(*) AS shared_songs,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM songs AS a JOIN songs AS b USING (track_key, artist_key)
WHERE a.album_id < b.album_id
GROUP BY a.album_id, b.album_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
