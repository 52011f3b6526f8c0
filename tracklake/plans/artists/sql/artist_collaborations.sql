WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY credited_id) AS tracks FROM current_credits
)
SELECT
    a.credited_id AS artist_a,
    b.credited_id AS artist_b,
    count(*) AS shared_tracks,
    count(DISTINCT a.album_id) AS shared_albums,
    count(*) / (a.tracks + b.tracks - count(*)) AS jaccard
FROM credits AS a JOIN credits AS b USING (track_id)
WHERE a.credited_id < b.credited_id
GROUP BY a.credited_id, b.credited_id, a.tracks, b.tracks
