SELECT run_date, search_term, attempt, reported_total, page_count, count(item_no) AS item_count
FROM landed_fetches LEFT JOIN catalog_items USING (run_date, search_term, attempt)
GROUP BY run_date, search_term, attempt, reported_total, page_count
