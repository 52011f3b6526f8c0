-- Each run date of the catalog with the one before it.
SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
FROM (SELECT DISTINCT run_date FROM catalog_tracks)
