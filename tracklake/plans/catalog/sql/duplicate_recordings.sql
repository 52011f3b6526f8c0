SELECT
    track_id, isrc,
    count(*) OVER (PARTITION BY isrc) AS group_size,
    first(track_id) OVER (PARTITION BY isrc ORDER BY popularity DESC NULLS LAST, track_id) AS canonical_track_id
FROM coded_tracks
WHERE isrc IS NOT NULL
QUALIFY group_size > 1
