WITH charted AS (
    SELECT *, timezone('UTC', landed_at)::DATE > run_date AS late FROM flat_chart
), listed AS (
    SELECT *, timezone('UTC', landed_at)::DATE > run_date AS late FROM flat_catalog
), days AS (
    SELECT run_date, count(*) FILTER (late) AS late_rows
    FROM (SELECT run_date, late FROM charted UNION ALL SELECT run_date, late FROM listed)
    GROUP BY run_date
), hot AS (
    SELECT run_date, count(*) FILTER (NOT charted.late AND NOT listed.late) AS on_time, count(*) AS in_all
    FROM charted JOIN listed USING (run_date, track_key, artist_key)
    GROUP BY run_date
), credited AS (
    SELECT
        run_date,
        count(DISTINCT [artist_id, artist_name]) FILTER (NOT late) AS on_time,
        count(DISTINCT [artist_id, artist_name]) AS in_all
    FROM listed
    GROUP BY run_date
)
SELECT
    run_date, late_rows,
    late_rows > 0 AS rebuilt,
    coalesce(hot.on_time, 0) AS hot_rows_before,
    coalesce(hot.in_all, 0) AS hot_rows_after,
    coalesce(credited.on_time, 0) AS artist_rows_before,
    coalesce(credited.in_all, 0) AS artist_rows_after
FROM days LEFT JOIN hot USING (run_date) LEFT JOIN credited USING (run_date)
