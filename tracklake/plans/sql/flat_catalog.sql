-- Each catalog record with its first artist, its song keys and its number of markets.
SELECT
    *,
    id AS track_id,
    name AS track_name,
    artists[1].id AS artist_id,
    artists[1].name AS artist_name,
    album.id AS album_id,
    len(available_markets)::INT AS country_cnt,
    lower(trim(name, ' ')) AS track_key,
    lower(trim(artists[1].name, ' ')) AS artist_key
FROM catalog_tracks
