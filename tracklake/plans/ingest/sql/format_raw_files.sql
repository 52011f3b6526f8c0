WITH records AS (
    SELECT file_path, generate_subscripts(entries, 1)::INT AS item_no, feed, run_date, unnest(entries) AS entry
    FROM current_files
)
SELECT
    * EXCLUDE (entry),
    entry ->> '$.name' AS track_name,
    entry ->> '$.artist.name' AS artist_name,
    list_filter(
        json_extract(entry, '$.image[*]'), lambda image: (image ->> '$.size') = 'extralarge'
    )[1] ->> '$."#text"' AS cover_image,
    try_cast(regexp_extract(entry ->> '$.playcount', '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS playcount,
    NULL::VARCHAR AS track_id,
    NULL::BIGINT AS popularity
FROM records
WHERE feed = 'chart'
UNION ALL
SELECT
    * EXCLUDE (entry),
    entry ->> '$.name',
    entry ->> '$.artists[0].name',
    list_filter(
        json_extract(entry, '$.album.images[*]'),
        lambda image: json_type(image, '$.height') = 'UBIGINT' AND try_cast(image ->> '$.height' AS BIGINT) >= 300
    )[1] ->> '$.url',
    NULL,
    entry ->> '$.id',
    CASE WHEN json_type(entry, '$.popularity') LIKE '%BIGINT' THEN try_cast(entry ->> '$.popularity' AS BIGINT) END
FROM records
WHERE feed = 'catalog'
