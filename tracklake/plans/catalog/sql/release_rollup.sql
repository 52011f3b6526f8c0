WITH tracks AS (
    SELECT *, album.album_type, nullif(try_cast(regexp_extract(album.release_date, '^\d{4}') AS INT), 0) AS release_year
    FROM current_tracks
)
SELECT
    ['year_type', 'year', 'type', 'all'][grouping(release_year, album_type) + 1] AS grain,
    release_year, album_type,
    count(*) AS track_count,
    count(DISTINCT album_id) AS album_count,
    avg(popularity) AS avg_popularity,
    avg(duration_ms / 60000) AS avg_duration_min,
    avg(explicit::INT) AS explicit_share
FROM tracks
GROUP BY CUBE (release_year, album_type)
HAVING count(*) > 0
