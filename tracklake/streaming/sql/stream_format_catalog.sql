SELECT DISTINCT
    record_id, run_date, track_id, track_name, artist_id, artist_name, album_id, popularity,
    list_filter(album.images, lambda image: image.height >= 300)[1].url AS cover_image
FROM flat_catalog
