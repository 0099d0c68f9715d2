"""Compare every named query that has an exact result with its DuckDB reference SQL."""

import pytest

from gridglow.plans import (
    activity,
    activity_sql,
    areas,
    areas_sql,
    authors,
    authors_sql,
    delivery,
    delivery_sql,
    heat,
    heat_sql,
    learning,
    locations,
    locations_sql,
    regions,
    regions_sql,
    streams,
    streams_sql,
    words,
    words_sql,
    zones,
    zones_sql,
)
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL = {
    locations.drop_unlocated: locations_sql.LOCATED_DELIVERIES,
    locations.extract_location: locations_sql.LOCATION_STATUS,
    locations.parse_location: locations_sql.PARSED_LOCATIONS,
    locations.cell_row_col: locations_sql.ROWS_AND_COLUMNS,
    locations.cell_id: locations_sql.CELL_IDS,
    locations.cell_center: locations_sql.CELL_CENTERS,
    locations.assign_cells: locations_sql.ASSIGNED_CELLS,
    locations.project_mercator: locations_sql.PROJECTED_POSTS,
    activity.activity_snapshot: activity_sql.SNAPSHOT,
    activity.join_grid: activity_sql.FULL_SNAPSHOT,
    activity.zero_fill: activity_sql.FULL_SNAPSHOT_PER_MINUTE,
    activity.peak_activity: activity_sql.PEAKS,
    activity.trailing_count: activity_sql.TRAILING_COUNTS,
    activity.hottest_cells: activity_sql.HOTTEST_CELLS,
    activity.frame_deltas: activity_sql.CHANGES_BETWEEN_TICKS,
    activity.cell_activity_profile: activity_sql.CELL_PROFILES,
    activity.activity_history_backfill: activity_sql.HISTORY_BY_CREATION,
    activity.late_arrival_merge: activity_sql.COUNTS_BY_CREATION_MINUTE,
    activity.grid_pyramid: activity_sql.COUNTS_PER_ZOOM_STEP,
    activity.adaptive_grid: activity_sql.ADAPTIVE_CELLS,
    activity.activity_density: activity_sql.DENSITY,
    activity.hot_spot_scores: activity_sql.HOT_SPOT_SCORES,
    regions.latest_per_cell: regions_sql.LATEST_WRITES,
    regions.active_cells: regions_sql.ACTIVE_CELLS,
    regions.region_upsert_job: regions_sql.LATEST_WRITES,
    regions.active_regions_export: regions_sql.ACTIVE_CELLS,
    regions.cell_center_repair: regions_sql.CHECKED_CENTERS,
    regions.region_table_as_of: regions_sql.ACTIVE_CELLS_PER_MINUTE,
    regions.region_log_compaction: regions_sql.UNCHANGED_PERIODS,
    regions.region_log_retention: regions_sql.RETAINED_WRITES,
    streams.read_posts: streams_sql.FLATTENED_POSTS,
    streams.live_activity_job: streams_sql.FINAL_ACTIVITY,
    streams.scan_activity: streams_sql.FINAL_ACTIVE_CELLS,
    streams.feed_to_active_cells_job: streams_sql.FINAL_ACTIVE_CELLS_OF_FEED,
    streams.live_heat_map_job: streams_sql.FINAL_HEAT_MAP,
    streams.multi_source_live_job: streams_sql.FINAL_ACTIVE_CELLS_OF_BOTH_SOURCES,
    streams.recent_points: streams_sql.FINAL_DOTS,
    streams.stream_decayed_heat: streams_sql.FINAL_DECAYED_HEAT,
    streams.stateful_trailing_count: streams_sql.RUNNING_COUNTS,
    streams.stream_dedup_activity: streams_sql.DISTINCT_POSTS_PER_MINUTE,
    streams.tumbling_activity: streams_sql.COUNTS_PER_PANE,
    streams.sliding_activity: streams_sql.SLIDING_COUNTS,
    streams.idle_decay: streams_sql.SLIDING_COUNTS_WITH_ZEROS,
    streams.event_time_activity: streams_sql.SLIDING_COUNTS_BY_CREATION,
    streams.stream_active_spells: streams_sql.ACTIVITY_SESSIONS,
    streams.stream_filter_activity: streams_sql.SLIDING_COUNTS_PER_FILTER,
    streams.stream_top_words: streams_sql.TOP_WORDS_PER_MINUTE,
    streams.stream_burst_alerts: streams_sql.BURST_ONSETS,
    heat.heat_intensity: heat_sql.CELL_INTENSITIES,
    heat.activity_frames: heat_sql.FRAME_POINTS,
    heat.spread_points: heat_sql.POINTS_PER_TILE,
    heat.heat_raster: heat_sql.CANVAS_RASTERS,
    heat.color_scale: heat_sql.PALETTES,
    heat.colorize_raster: heat_sql.COLOURED_CANVASES,
    heat.heat_map_render: heat_sql.CURRENT_HEAT_MAP,
    heat.viewer_heat_maps: heat_sql.VIEWER_IMAGE_SUMMARIES,
    heat.heat_map_timelapse: heat_sql.MINUTE_FRAME_SUMMARIES,
    heat.heat_tile_pyramid: heat_sql.TILE_PIXELS,
    words.top_words_per_cell: words_sql.TOP_WORDS,
    words.distinctive_words: words_sql.DISTINCTIVE_WORDS,
    words.trending_words: words_sql.TRENDING_WORDS,
    words.word_heat_maps: words_sql.WORD_HEAT_LAYERS,
    words.similar_cells: words_sql.MOST_SIMILAR_CELLS,
    words.hashtag_spread: words_sql.HASHTAG_SPREAD,
    words.language_mix: words_sql.LANGUAGE_SHARES,
    authors.distinct_author_activity: authors_sql.AUTHORS_PER_TICK,
    authors.stationary_sources: authors_sql.STATIONARY_ACCOUNTS,
    authors.cell_flows: authors_sql.MOVES_BETWEEN_CELLS,
    authors.impossible_travel: authors_sql.IMPOSSIBLE_JUMPS,
    delivery.feed_ingest_job: delivery_sql.TYPED_LINES,
    delivery.stream_delete_notices: delivery_sql.POSTS_NOT_WITHDRAWN,
    delivery.feed_health_report: delivery_sql.CONNECTION_HEALTH,
    delivery.withheld_per_minute: delivery_sql.WITHHELD_PER_MINUTE,
    delivery.coverage_report: delivery_sql.COVERAGE,
    delivery.arrival_gaps: delivery_sql.ARRIVAL_GAPS,
    delivery.clock_comparison: delivery_sql.COUNTS_BY_BOTH_CLOCKS,
    areas.filter_bbox: areas_sql.POSTS_PER_FILTER,
    areas.place_fallback_activity: areas_sql.COUNTS_WITH_PLACE_FALLBACK,
    areas.nearest_city_activity: areas_sql.COUNTS_PER_NEAREST_CITY,
    areas.place_agreement: areas_sql.POINTS_INSIDE_THEIR_PLACE,
    areas.country_activity: areas_sql.COUNTS_PER_COUNTRY,
    zones.hot_zones: zones_sql.ZONES,
    zones.hot_zone_tracks: zones_sql.TRACKS,
    zones.peak_basins: zones_sql.BASINS,
    zones.density_clusters: zones_sql.CLUSTERS,
    zones.nearby_trailing_count: zones_sql.NEARBY_COUNTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        activity.adaptive_grid,
        activity.late_arrival_merge,
        areas.nearest_city_activity,
        delivery.arrival_gaps,
        heat.heat_contours,
        heat.heat_map_timelapse,
        learning.activity_forecast,
        learning.activity_hubs,
        learning.locate_posts_from_text,
        learning.regional_topics,
        regions.region_log_retention,
        regions.region_table_as_of,
        streams.live_heat_map_job,
        streams.recent_points,
        streams.sliding_activity,
        streams.stateful_trailing_count,
        streams.stream_burst_alerts,
        words.similar_cells,
        zones.density_clusters,
    ],
)
def test_queries_using_input_statistics_handle_empty_input(spark, empty_data, query):
    assert query(spark, empty_data).toArrow().num_rows == 0
