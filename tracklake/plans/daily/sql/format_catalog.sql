-- Without ingestion_time_utc, which is the instant of the run.
SELECT
    run_date, track_name, track_id, duration_ms, explicit, popularity, preview_url, track_number, disc_number,
    external_ids.isrc,
    external_urls.spotify AS track_url,
    uri AS track_uri,
    is_playable, is_local, available_markets, artist_name, artist_id,
    artists[1].external_urls.spotify AS artist_url,
    artists[1].uri AS artist_uri,
    album.name AS album_name,
    album_id, album.album_type, album.release_date, album.release_date_precision,
    album.total_tracks AS album_total_tracks,
    album.external_urls.spotify AS album_url,
    album.uri AS album_uri,
    list_filter(album.images, lambda image: image.height >= 300)[1].url AS cover_image
FROM flat_catalog
