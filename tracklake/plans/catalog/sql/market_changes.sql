WITH listed AS (
    SELECT track_id, run_date, list_distinct(available_markets) AS markets
    FROM flat_catalog
    WHERE track_id IS NOT NULL AND available_markets IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, run_date ORDER BY landed_at DESC, record_id DESC) = 1
), compared AS (
    SELECT *, lag(run_date) OVER track AS previous_date, lag(markets) OVER track AS previous_markets
    FROM listed
    WINDOW track AS (PARTITION BY track_id ORDER BY run_date)
)
SELECT track_id, run_date, market, previous_date, if(list_contains(markets, market), 'added', 'removed') AS change_type
FROM (SELECT *, unnest(list_distinct(markets || previous_markets)) AS market FROM compared)
WHERE list_contains(markets, market) != list_contains(previous_markets, market)
