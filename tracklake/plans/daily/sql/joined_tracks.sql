SELECT
    run_date,
    chart.record_id AS chart_record_id,
    listed.record_id AS catalog_record_id,
    track_key, artist_key, playcount, popularity,
    try_cast(playcount::HUGEINT * popularity AS BIGINT) AS dual_score,
    listed.duration_ms,
    sign(listed.duration_ms) * ((abs(listed.duration_ms::HUGEINT) + 300) // 600) / 100 AS duration_min,
    album_id,
    album.name AS album_name,
    country_cnt
FROM flat_chart AS chart JOIN flat_catalog AS listed USING (run_date, track_key, artist_key)
