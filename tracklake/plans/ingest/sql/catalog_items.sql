-- The items on the pages of each landed fetch.
WITH pages AS (
    SELECT *, document -> '$.tracks.items[*]' AS entries
    FROM needed_requests JOIN landed_fetches USING (run_date, search_term, attempt)
    WHERE page_limit = 50
)
SELECT
    run_date, search_term, page_offset, generate_subscripts(entries, 1)::INT AS item_no, attempt,
    unnest(entries) AS entry
FROM pages
