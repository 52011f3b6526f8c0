WITH raw AS (
    SELECT feed, run_date, unnest(entries) AS entry FROM current_files
    UNION ALL SELECT 'chart', run_date, entry FROM chart_entries
    UNION ALL SELECT 'catalog', run_date, entry FROM catalog_items
), charted AS (
    SELECT
        run_date,
        lower(trim(entry ->> '$.name', ' ')) AS track_key,
        lower(trim(entry ->> '$.artist.name', ' ')) AS artist_key,
        try_cast(regexp_extract(entry ->> '$.playcount', '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS playcount
    FROM raw WHERE feed = 'chart'
), listed AS (
    SELECT
        run_date,
        entry ->> '$.id' AS track_id,
        entry ->> '$.artists[0].id' AS artist_id,
        entry ->> '$.artists[0].name' AS artist_name,
        lower(trim(entry ->> '$.name', ' ')) AS track_key,
        lower(trim(artist_name, ' ')) AS artist_key,
        CASE WHEN json_type(entry, '$.popularity') LIKE '%BIGINT'
            THEN try_cast(entry ->> '$.popularity' AS BIGINT) END AS popularity
    FROM raw WHERE feed = 'catalog'
), figures AS (
    SELECT run_date, (entries IS NULL)::INT AS skipped FROM current_files WHERE run_date IS NOT NULL
    UNION ALL BY NAME SELECT run_date FROM chart_responses
    UNION ALL BY NAME SELECT run_date FROM catalog_responses
    UNION ALL BY NAME SELECT run_date, 1 AS chart, playcount FROM charted
    UNION ALL BY NAME SELECT run_date, 1 AS catalog, popularity FROM listed
    UNION ALL BY NAME
    SELECT run_date, count(DISTINCT track_id) AS tracks FROM listed GROUP BY run_date, artist_id, artist_name
    UNION ALL BY NAME
    SELECT run_date, 1 AS hot, try_cast(playcount::HUGEINT * popularity AS BIGINT) AS score
    FROM charted JOIN listed USING (run_date, track_key, artist_key)
)
SELECT
    run_date,
    coalesce(sum(skipped), 0)::BIGINT AS skipped_files,
    count(chart) AS chart_rows,
    count(catalog) AS catalog_rows,
    coalesce(sum(playcount), 0)::DECIMAL(38, 0) AS total_playcount,
    coalesce(sum(popularity), 0)::DECIMAL(38, 0) AS total_popularity,
    count(tracks) AS artist_rows,
    coalesce(sum(tracks), 0)::BIGINT AS total_tracks,
    count(hot) AS hot_rows,
    coalesce(sum(score), 0)::DECIMAL(38, 0) AS total_score,
    artist_rows + hot_rows AS mirror_rows,
    artist_rows + hot_rows AS document_count
FROM figures
GROUP BY run_date
