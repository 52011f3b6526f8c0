WITH RECURSIVE links AS (
    SELECT track_id AS a, min(track_id) OVER (PARTITION BY isrc) AS b FROM coded_tracks WHERE isrc IS NOT NULL
    UNION
    SELECT track_id, min(track_id) OVER (PARTITION BY track_key, artist_key)
    FROM coded_tracks
    WHERE track_key != '' AND artist_key != ''
), arcs AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached AS (
    SELECT track_id, track_id AS origin FROM coded_tracks
    UNION
    SELECT b, origin FROM reached JOIN arcs ON a = track_id WHERE origin < b
)
SELECT track_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY track_id
