-- The highest complete attempt at each search.
SELECT run_date, search_term, attempt, max(total) AS reported_total, count(*) - 1 AS page_count
FROM needed_requests
GROUP BY run_date, search_term, attempt
HAVING count(document) = count(*)
QUALIFY attempt = max(attempt) OVER (PARTITION BY run_date, search_term)
