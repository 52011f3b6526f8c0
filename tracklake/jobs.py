"""Registry of job entry points, grouped by category."""

from __future__ import annotations

from tracklake.models.artist_likeness import similar_artists
from tracklake.models.chart_exit import chart_exit_model
from tracklake.models.forecast import play_forecast
from tracklake.models.popularity import popularity_model
from tracklake.models.same_song import match_classifier
from tracklake.models.segments import track_segments
from tracklake.models.song_identity import song_master, song_records, song_redirects
from tracklake.plans.artists.network import (
    artist_collaborations,
    artist_communities,
    artist_distance_to_chart,
    artist_influence,
)
from tracklake.plans.artists.profiles import artist_dimension, artist_top_tracks
from tracklake.plans.catalog.albums import (
    album_dimension,
    release_rollup,
    similar_albums,
)
from tracklake.plans.catalog.current import catalog_upsert
from tracklake.plans.catalog.history import (
    catalog_daily_diff,
    catalog_history,
    popularity_trend,
)
from tracklake.plans.catalog.markets import (
    market_availability,
    market_changes,
    market_top_songs,
)
from tracklake.plans.catalog.recordings import duplicate_recordings, recording_clusters
from tracklake.plans.catalog.records import largest_cover, track_artists
from tracklake.plans.charts.plays import (
    daily_play_gains,
    play_concentration,
    play_spikes,
    weekly_trending,
)
from tracklake.plans.charts.positions import (
    chart_movers,
    chart_retention,
    chart_runs,
    top_chart,
)
from tracklake.plans.charts.reach import song_chart_reach
from tracklake.plans.daily.backfill import backfill_late_records, rebuild_late_days
from tracklake.plans.daily.formatting import format_catalog, format_chart
from tracklake.plans.daily.mirror import repair_mirror
from tracklake.plans.daily.rebuild import format_raw_layer, rebuild_from_raw
from tracklake.plans.daily.recovery_drill import daily_run_resume
from tracklake.plans.daily.run import daily_run, run_day
from tracklake.plans.daily.search_export import export_search_docs, search_index_sync
from tracklake.plans.daily.usage import artist_track_counts, hot_tracks, joined_tracks
from tracklake.plans.ingest.catalog_landing import land_catalog
from tracklake.plans.ingest.chart_landing import land_chart
from tracklake.plans.ingest.raw_files import (
    compact_raw_files,
    format_raw_files,
    raw_file_audit,
)
from tracklake.plans.ingest.schema_drift import raw_schema_drift
from tracklake.plans.ingest.search_reports import (
    catalog_page_gaps,
    catalog_paging_drift,
    search_term_yield,
)
from tracklake.plans.matching.coverage import (
    artist_namesakes,
    match_coverage,
    unmatched_chart_songs,
)
from tracklake.plans.matching.recovery import (
    artist_id_crosswalk,
    match_any_artist,
    match_loose_names,
    match_misspelt_titles,
)
from tracklake.plans.matching.scores import (
    artist_leaderboard,
    feed_agreement,
    hot_songs,
    hot_songs_as_of,
)
from tracklake.plans.quality.consistency import chart_duration_units, match_label_audit
from tracklake.plans.quality.profiles import daily_load_report, field_profile
from tracklake.plans.quality.validation import validate_catalog, validate_chart
from tracklake.plans.summaries.distributions import (
    approx_flooding_songs,
    approx_score_quantiles,
)
from tracklake.plans.summaries.sketches import (
    approx_artist_track_counts,
    approx_market_overlap,
)
from tracklake.streaming.artist_counts import stream_artist_track_counts
from tracklake.streaming.fetch_health import stream_fetch_health
from tracklake.streaming.formatting import stream_format_catalog
from tracklake.streaming.landing import stream_land_catalog
from tracklake.streaming.matches import stream_hot_tracks
from tracklake.streaming.song_state import stream_song_state

JOBS_BY_CATEGORY = {
    "Ingestion": (
        land_chart,
        land_catalog,
        format_raw_files,
        raw_file_audit,
        compact_raw_files,
        raw_schema_drift,
        catalog_page_gaps,
        catalog_paging_drift,
        search_term_yield,
    ),
    "The daily run": (
        format_chart,
        format_catalog,
        artist_track_counts,
        hot_tracks,
        export_search_docs,
        daily_run,
        run_day,
        daily_run_resume,
        backfill_late_records,
        rebuild_late_days,
        rebuild_from_raw,
        format_raw_layer,
        repair_mirror,
        joined_tracks,
        search_index_sync,
    ),
    "Data quality": (
        validate_chart,
        validate_catalog,
        daily_load_report,
        field_profile,
        chart_duration_units,
        match_label_audit,
    ),
    "Catalog": (
        track_artists,
        largest_cover,
        catalog_upsert,
        catalog_history,
        catalog_daily_diff,
        album_dimension,
        duplicate_recordings,
        market_availability,
        market_top_songs,
        market_changes,
        release_rollup,
        popularity_trend,
        recording_clusters,
        similar_albums,
    ),
    "Matching": (
        hot_songs,
        unmatched_chart_songs,
        match_coverage,
        artist_namesakes,
        match_loose_names,
        match_any_artist,
        match_misspelt_titles,
        hot_songs_as_of,
        artist_id_crosswalk,
        artist_leaderboard,
        feed_agreement,
    ),
    "Charts": (
        top_chart,
        song_chart_reach,
        chart_movers,
        chart_runs,
        daily_play_gains,
        weekly_trending,
        play_spikes,
        chart_retention,
        play_concentration,
    ),
    "Artists": (
        artist_dimension,
        artist_top_tracks,
        artist_collaborations,
        artist_influence,
        artist_distance_to_chart,
        artist_communities,
    ),
    "Summaries": (
        approx_artist_track_counts,
        approx_score_quantiles,
        approx_flooding_songs,
        approx_market_overlap,
    ),
    "Streaming": (
        stream_land_catalog,
        stream_format_catalog,
        stream_hot_tracks,
        stream_artist_track_counts,
        stream_song_state,
        stream_fetch_health,
    ),
    "Models": (
        match_classifier,
        popularity_model,
        play_forecast,
        chart_exit_model,
        track_segments,
        similar_artists,
        song_master,
        song_records,
        song_redirects,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
