WITH charted AS (
    SELECT
        run_date,
        entry ->> '$.name' AS track_name,
        entry ->> '$.artist.name' AS artist_name,
        try_cast(regexp_extract(entry ->> '$.playcount', '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS playcount,
        try_cast(regexp_extract(entry ->> '$.listeners', '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS listeners
    FROM chart_entries
), listed AS (
    SELECT
        run_date,
        entry ->> '$.id' AS track_id,
        entry ->> '$.name' AS track_name,
        entry ->> '$.artists[0].id' AS artist_id,
        entry ->> '$.artists[0].name' AS artist_name,
        CASE WHEN json_type(entry, '$.popularity') LIKE '%BIGINT'
            THEN try_cast(entry ->> '$.popularity' AS BIGINT) END AS rating,
        CASE WHEN json_type(entry, '$.available_markets') = 'ARRAY'
            THEN json_array_length(entry, '$.available_markets') END AS reach
    FROM catalog_items
)
SELECT
    run_date, 'artist_track_count_metrics' AS index_name, artist_id, artist_name,
    count(DISTINCT track_id) AS track_count
FROM listed
GROUP BY run_date, artist_id, artist_name
UNION ALL BY NAME
SELECT
    charted.run_date, 'hot_tracks' AS index_name, charted.track_name, charted.artist_name,
    try_cast(playcount::HUGEINT * rating AS BIGINT) AS dual_score,
    playcount, listeners, reach::INT AS country_cnt
FROM charted JOIN listed
    ON charted.run_date = listed.run_date
    AND lower(trim(charted.track_name, ' ')) = lower(trim(listed.track_name, ' '))
    AND lower(trim(charted.artist_name, ' ')) = lower(trim(listed.artist_name, ' '))
