WITH scores AS (
    SELECT run_date, list(dual_score ORDER BY dual_score) AS ascending FROM hot_tracks WHERE dual_score IS NOT NULL
    GROUP BY run_date
)
SELECT run_date, pct, len(ascending) AS score_count, ascending[(len(ascending) * pct + 99) // 100] AS score
FROM (SELECT *, unnest([25, 50, 75, 90, 99]) AS pct FROM scores)
