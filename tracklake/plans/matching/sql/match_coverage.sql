WITH days AS (
    SELECT run_date FROM chart_tracks UNION SELECT run_date FROM catalog_tracks
), songs AS (
    SELECT *, charted * listed AS fanout
    FROM (SELECT run_date, track_key, artist_key, count(*) AS charted FROM chart_song_rows GROUP BY ALL)
    FULL JOIN (SELECT run_date, track_key, artist_key, count(*) AS listed FROM catalog_song_rows GROUP BY ALL)
        USING (run_date, track_key, artist_key)
)
SELECT
    run_date,
    count(charted) AS chart_songs,
    count(listed) AS catalog_songs,
    count(fanout) AS matched_songs,
    count(fanout) / nullif(count(charted), 0) AS match_rate,
    coalesce(sum(fanout), 0)::BIGINT AS joined_rows,
    coalesce(max(fanout), 0) AS max_fanout
FROM days LEFT JOIN songs USING (run_date)
GROUP BY run_date
