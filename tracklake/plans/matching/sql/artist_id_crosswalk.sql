WITH links AS (
    SELECT artist_mbid, artist_id, count(*) AS shared_songs
    FROM (SELECT DISTINCT track_key, artist_key, artist_mbid FROM flat_chart WHERE artist_mbid != '')
    JOIN (SELECT DISTINCT track_key, artist_key, artist_id FROM flat_catalog WHERE artist_id IS NOT NULL)
        USING (track_key, artist_key)
    GROUP BY artist_mbid, artist_id
)
SELECT *, count(*) OVER (PARTITION BY artist_mbid) AS candidates
FROM links
QUALIFY row_number() OVER (PARTITION BY artist_mbid ORDER BY shared_songs DESC, artist_id) = 1
