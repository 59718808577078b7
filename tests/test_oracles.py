"""Every job with a SQL statement of its result, checked against DuckDB.

Each job runs on Spark over the sample tables and must return exactly the
rows (as a multiset, floats to 6 places) and columns of its SQL.
"""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from watchkit.plans import accounts, audiences, catalog, logs, points, ratings, watch
from watchkit.streaming import jobs as streams

CASES = [
    (watch.watch_snapshot_scan, watch.WATCH_SNAPSHOT_SCAN_SQL),
    (watch.snapshot_interactions, watch.SNAPSHOT_INTERACTIONS_SQL),
    (watch.feature_token_quarantine, watch.FEATURE_TOKEN_QUARANTINE_SQL),
    (watch.device_index_dictionary, watch.DEVICE_INDEX_DICTIONARY_SQL),
    (watch.snapshot_top_items_named, watch.SNAPSHOT_TOP_ITEMS_NAMED_SQL),
    (watch.snapshot_profile_report, watch.SNAPSHOT_PROFILE_REPORT_SQL),
    (watch.interaction_summary, watch.INTERACTION_SUMMARY_SQL),
    (watch.unit_total_users, watch.UNIT_TOTAL_USERS_SQL),
    (watch.unit_weight_users, watch.UNIT_WEIGHT_USERS_SQL),
    (watch.heavy_users, watch.HEAVY_USERS_SQL),
    (watch.item_popularity_named, watch.ITEM_POPULARITY_NAMED_SQL),
    (watch.long_tail_items, watch.LONG_TAIL_ITEMS_SQL),
    (watch.singleton_item_count, watch.SINGLETON_ITEM_COUNT_SQL),
    (watch.user_total_weight_histogram, watch.USER_TOTAL_WEIGHT_HISTOGRAM_SQL),
    (watch.daily_interaction_profile, watch.DAILY_INTERACTION_PROFILE_SQL),
    (watch.per_date_top_items, watch.PER_DATE_TOP_ITEMS_SQL),
    (watch.catalog_index_conflicts, watch.CATALOG_INDEX_CONFLICTS_SQL),
    (watch.catalog_current_names, watch.CATALOG_CURRENT_NAMES_SQL),
    (watch.catalog_coverage_gaps, watch.CATALOG_COVERAGE_GAPS_SQL),
    (watch.duplicate_snapshot_rows, watch.DUPLICATE_SNAPSHOT_ROWS_SQL),
    (watch.late_snapshot_rows, watch.LATE_SNAPSHOT_ROWS_SQL),
    (watch.user_top_watched_named, watch.USER_TOP_WATCHED_NAMED_SQL),
    (watch.user_history_names, watch.USER_HISTORY_NAMES_SQL),
    (watch.device_history_lookup, watch.DEVICE_HISTORY_LOOKUP_SQL),
    (watch.holdout_split, watch.HOLDOUT_SPLIT_SQL),
    (watch.heldout_pairs_for_users, watch.HELDOUT_PAIRS_FOR_USERS_SQL),
    (watch.popular_unseen_items, watch.POPULAR_UNSEEN_ITEMS_SQL),
    (watch.popularity_scored_heldout, watch.POPULARITY_SCORED_HELDOUT_SQL),
    (watch.snapshot_interactions_table_write, watch.SNAPSHOT_INTERACTIONS_TABLE_WRITE_SQL),
    (ratings.rating_csv_typed_scan, ratings.RATING_CSV_TYPED_SCAN_SQL),
    (ratings.rating_line_quarantine, ratings.RATING_LINE_QUARANTINE_SQL),
    (ratings.rating_json_reencode, ratings.RATING_JSON_REENCODE_SQL),
    (ratings.most_active_raters_report, ratings.MOST_ACTIVE_RATERS_REPORT_SQL),
    (ratings.rater_activity_stats, ratings.RATER_ACTIVITY_STATS_SQL),
    (ratings.member_ratings_lookup, ratings.MEMBER_RATINGS_LOOKUP_SQL),
    (ratings.member_table_load, ratings.MEMBER_TABLE_LOAD_SQL),
    (ratings.member_line_quarantine, ratings.MEMBER_LINE_QUARANTINE_SQL),
    (ratings.member_sql_preview, ratings.MEMBER_SQL_PREVIEW_SQL),
    (ratings.most_active_raters_named, ratings.MOST_ACTIVE_RATERS_NAMED_SQL),
    (accounts.state_discount_stddev, accounts.STATE_DISCOUNT_STDDEV_SQL),
    (accounts.state_account_counts, accounts.STATE_ACCOUNT_COUNTS_SQL),
    (accounts.account_discount_transform, accounts.ACCOUNT_DISCOUNT_TRANSFORM_SQL),
    (accounts.state_sales_stats, accounts.STATE_SALES_STATS_SQL),
    (accounts.account_id_conflicts, accounts.ACCOUNT_ID_CONFLICTS_SQL),
    (logs.log_keyword_line_counts, logs.LOG_KEYWORD_LINE_COUNTS_SQL),
    (logs.log_line_count, logs.LOG_LINE_COUNT_SQL),
    (points.labeled_points_scan, points.LABELED_POINTS_SCAN_SQL),
    (points.point_line_quarantine, points.POINT_LINE_QUARANTINE_SQL),
    (points.feature_point_validation, points.FEATURE_POINT_VALIDATION_SQL),
    (points.kmeans_assign_points, points.KMEANS_ASSIGN_POINTS_SQL),
    (points.point_cosine_to_query, points.POINT_COSINE_TO_QUERY_SQL),
    (audiences.co_watched_items_named, audiences.CO_WATCHED_ITEMS_NAMED_SQL),
    (audiences.device_retention_cohorts, audiences.DEVICE_RETENTION_COHORTS_SQL),
    (catalog.catalog_name_history, catalog.CATALOG_NAME_HISTORY_SQL),
    (logs.log_hourly_activity, logs.LOG_HOURLY_ACTIVITY_SQL),
    (streams.stream_snapshot_item_counts, streams.STREAM_SNAPSHOT_ITEM_COUNTS_SQL),
    (streams.stream_latest_device_features, streams.STREAM_LATEST_DEVICE_FEATURES_SQL),
    (streams.stream_log_keyword_counts, streams.STREAM_LOG_KEYWORD_COUNTS_SQL),
    (streams.stream_rating_activity_top, streams.STREAM_RATING_ACTIVITY_TOP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


#: Jobs whose inputs carry the odd rows (nulls, repeats, repeated keys).
ODD_CASES = [c for c in CASES if c[0].__module__.endswith(("watch", "audiences", "catalog", "ratings", "accounts", "logs", "points"))]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows sample next to the scale folders")
    assert_same(job(spark, odd), duck(odd), sql)
