WITH totals AS (
    SELECT
        run_date,
        sum(playcount) AS plays,
        row_number() OVER (PARTITION BY run_date ORDER BY sum(playcount) DESC) AS place,
        count(*) OVER (PARTITION BY run_date) AS places
    FROM daily_plays
    GROUP BY run_date, artist_key
)
SELECT
    run_date,
    count(*) AS artist_count,
    sum(plays)::DECIMAL(38, 0) AS total_plays,
    sum(plays) FILTER (place <= 10) / nullif(sum(plays), 0) AS top10_share,
    sum(plays * (places + 1 - 2 * place)) / nullif(count(*) * sum(plays), 0) AS gini
FROM totals
GROUP BY run_date
