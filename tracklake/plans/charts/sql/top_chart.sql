SELECT
    run_date,
    row_number() OVER (
        PARTITION BY run_date ORDER BY playcount DESC, track_name, artist_name, record_id
    )::INT AS chart_rank,
    record_id, track_name, artist_name, playcount, listeners
FROM flat_chart
QUALIFY chart_rank <= 500
