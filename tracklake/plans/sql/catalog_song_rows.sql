-- The catalog records that name a song.
SELECT * FROM flat_catalog WHERE track_key IS NOT NULL AND artist_key IS NOT NULL
