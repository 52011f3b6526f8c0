WITH dated AS (
    SELECT
        *,
        album.release_date || MAP {'year': '-01-01', 'month': '-01', 'day': ''}[album.release_date_precision] AS iso
    FROM flat_catalog
), checked AS (
    SELECT record_id, run_date, concat_ws(
        ',',
        if(trim(track_id, ' ') != '', NULL, 'no_track_id'),
        if(track_key != '', NULL, 'no_track_name'),
        if(trim(artist_id, ' ') != '' AND artist_key != '', NULL, 'no_artist'),
        if(popularity BETWEEN 0 AND 100, NULL, 'bad_popularity'),
        if(duration_ms >= 1, NULL, 'bad_duration'),
        if(
            len(list_filter(available_markets, lambda market: regexp_full_match(market, '[A-Z]{2}'))) = country_cnt,
            NULL, 'bad_markets'
        ),
        if(
            regexp_full_match(iso, '\d{4}-\d\d-\d\d') AND iso >= '0001' AND try_cast(iso AS DATE) IS NOT NULL,
            NULL, 'bad_release_date'
        )
    ) AS problems
    FROM dated
)
SELECT record_id, run_date, problems = '' AS is_valid, problems FROM checked
