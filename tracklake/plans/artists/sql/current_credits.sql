-- Each current track once per distinct artist id that it credits.
SELECT
    unnest(list_distinct([credit.id FOR credit IN artists])) AS credited_id,
    track_id, track_name, popularity, album_id,
    artist_id AS first_id
FROM current_tracks
