WITH tracks AS (
    SELECT
        run_date, artist_id,
        list_distinct(available_markets) AS markets,
        count(*) OVER (PARTITION BY run_date) AS listed
    FROM daily_tracks
)
SELECT
    run_date, market,
    count(*) AS track_count,
    count(DISTINCT artist_id) AS artist_count,
    count(*) FILTER (len(markets) = 1) AS exclusive_tracks,
    count(*) / max(listed) AS catalog_share
FROM (SELECT *, unnest(markets) AS market FROM tracks)
GROUP BY run_date, market
