-- The chart records that name a song.
SELECT * FROM flat_chart WHERE track_key IS NOT NULL AND artist_key IS NOT NULL
