WITH fields AS (
    SELECT
        'chart' AS feed, run_date,
        unnest(['name', 'artist.name', 'playcount', 'listeners', 'mbid']) AS field_name,
        unnest([name, artist.name, playcount, listeners, mbid]) AS field_value
    FROM chart_tracks
    UNION ALL
    SELECT
        'catalog', run_date,
        unnest(['id', 'name', 'artists[0].id', 'artists[0].name', 'album.id', 'external_ids.isrc', 'popularity']),
        unnest([id, name, artists[1].id, artists[1].name, album.id, external_ids.isrc, popularity::VARCHAR])
    FROM catalog_tracks
)
SELECT
    feed, run_date, field_name,
    count(*) AS row_count,
    count(*) - count(field_value) AS null_count,
    count(*) FILTER (field_value = '') AS empty_count,
    count(DISTINCT field_value) AS distinct_count,
    max(length(field_value))::INT AS max_length
FROM fields
GROUP BY feed, run_date, field_name
