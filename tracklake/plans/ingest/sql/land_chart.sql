SELECT
    run_date, chart_name, item_no,
    entry ->> '$.name' AS track_name,
    entry ->> '$.artist.name' AS artist_name,
    entry ->> '$.playcount' AS playcount
FROM chart_entries
