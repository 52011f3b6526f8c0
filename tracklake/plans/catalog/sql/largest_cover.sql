SELECT
    record_id, track_id, album_id,
    list_max([image.url FOR image IN album.images IF image.height = cover_height]) AS cover_url,
    cover_height
FROM (SELECT *, list_max([image.height FOR image IN album.images]) AS cover_height FROM flat_catalog)
