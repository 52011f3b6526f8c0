WITH songs AS (
    SELECT
        run_date,
        max(chart.duration_ms)::HUGEINT AS stated,
        min(catalog.duration_ms)::HUGEINT - 3000 AS shortest,
        max(catalog.duration_ms)::HUGEINT + 3000 AS longest
    FROM chart_song_rows AS chart JOIN catalog_song_rows AS catalog USING (run_date, track_key, artist_key)
    WHERE chart.duration_ms > 0 AND catalog.duration_ms > 0
    GROUP BY run_date, track_key, artist_key
)
SELECT
    run_date,
    count(*) AS song_count,
    count(*) FILTER (stated * 1000 BETWEEN shortest AND longest) AS fit_as_seconds,
    count(*) FILTER (stated BETWEEN shortest AND longest) AS fit_as_milliseconds,
    CASE
        WHEN fit_as_seconds > song_count / 2 THEN 'seconds'
        WHEN fit_as_milliseconds > song_count / 2 THEN 'milliseconds'
    END AS likely_unit
FROM songs
GROUP BY run_date
