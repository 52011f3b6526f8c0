-- One flat row per chart record. DuckDB lower-cases a dotted capital I and a final sigma differently from Spark.
SELECT
    record_id, run_date, landed_at,
    name AS track_name,
    artist.name AS artist_name,
    if(regexp_full_match(playcount, '[\s\v]*[+-]?\d+[\s\v]*'), try_cast(playcount AS BIGINT), NULL) AS playcount,
    if(regexp_full_match(listeners, '[\s\v]*[+-]?\d+[\s\v]*'), try_cast(listeners AS BIGINT), NULL) AS listeners,
    if(regexp_full_match(duration, '[\s\v]*[+-]?\d+[\s\v]*'), try_cast(duration AS BIGINT), NULL) AS duration_ms,
    mbid AS track_mbid,
    artist.mbid AS artist_mbid,
    url AS track_url,
    artist.url AS artist_url,
    list_filter(image, lambda entry: entry.size = 'extralarge')[1]['#text'] AS cover_image,
    lower(trim(name, ' ')) AS track_key,
    lower(trim(artist.name, ' ')) AS artist_key
FROM chart_tracks
