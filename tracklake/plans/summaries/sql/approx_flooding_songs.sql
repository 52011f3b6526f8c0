SELECT track_key, artist_key, count(*) AS row_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM catalog_song_rows
GROUP BY track_key, artist_key
QUALIFY 200 * row_estimate >= total_rows
