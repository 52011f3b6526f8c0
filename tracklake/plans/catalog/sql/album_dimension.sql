SELECT
    album_id,
    album.name AS album_name,
    album.album_type,
    CASE WHEN regexp_full_match(album.release_date, '\d{4}(-\d\d){0,2}') AND album.release_date >= '0001'
        THEN try_cast(left(album.release_date || '-01-01', 10) AS DATE) END AS release_day,
    album.total_tracks,
    count(DISTINCT track_id) OVER (PARTITION BY album_id) AS tracks_seen,
    tracks_seen >= album.total_tracks AS is_complete
FROM flat_catalog
WHERE album_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY run_date DESC, landed_at DESC, record_id DESC) = 1
