"""Whole jobs: stream restarts, partitioned rewrites, sinks, models and plan shapes."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from watchkit.operators import interactions as ix
from watchkit.plans import points, ratings, watch
from watchkit.streaming import jobs as streams


def _split_into_files(src: str, folder: str, parts: int, order: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files (in ``order`` when given); return their paths."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _staged_source(src: str, scratch: str, parts: int, order: str | None = None):
    """Files in a staging folder, copied into the stream's folder as they "arrive"."""
    stage = os.path.join(scratch, "stage")
    files = _split_into_files(src, stage, parts, order)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    return files, live


def _arrive(files, live):
    for f in files:
        shutil.copy(f, os.path.join(live, os.path.basename(f)))


def test_item_counts_stream_restarts_without_loss_or_repeats(spark, sf0001, scratch):
    files, live = _staged_source(f"{sf0001}/watch_features.parquet", scratch, 6, "load_ts")
    state = os.path.join(scratch, "state")
    _arrive(files[:3], live)
    streams.run_snapshot_item_counts(spark, live, state, max_files_per_trigger=1)
    _arrive(files[3:], live)
    table = streams.run_snapshot_item_counts(spark, live, state, max_files_per_trigger=2)
    assert_same(table.latest(), duck(sf0001), streams.STREAM_SNAPSHOT_ITEM_COUNTS_SQL)


def test_latest_features_stream_is_order_free(spark, sf0001, scratch):
    files, live = _staged_source(f"{sf0001}/watch_features.parquet", scratch, 5, "imei")
    state = os.path.join(scratch, "state")
    _arrive(list(reversed(files))[:2], live)
    streams.run_latest_device_features(spark, live, state, max_files_per_trigger=1)
    _arrive(list(reversed(files))[2:], live)
    table = streams.run_latest_device_features(spark, live, state, max_files_per_trigger=1)
    assert_same(table.latest(), duck(sf0001), streams.STREAM_LATEST_DEVICE_FEATURES_SQL)


def test_rating_stream_quarantines_per_batch_and_restarts(spark, sf0001, scratch):
    files, live = _staged_source(f"{sf0001}/rating_lines.parquet", scratch, 4)
    state = os.path.join(scratch, "state")
    _arrive(files[:1], live)
    streams.run_rating_activity(spark, live, state, max_files_per_trigger=1)
    _arrive(files[1:], live)
    table = streams.run_rating_activity(spark, live, state, max_files_per_trigger=1)
    assert_same(streams.top_raters(table.latest()), duck(sf0001), streams.STREAM_RATING_ACTIVITY_TOP_SQL)
    rejected = spark.read.parquet(os.path.join(state, "quarantine")).count()
    assert rejected == ratings.rating_line_quarantine(spark, sf0001).count()


def test_keyword_stream_restarts(spark, sf0001, scratch):
    files, live = _staged_source(f"{sf0001}/app_log_lines.parquet", scratch, 3)
    state = os.path.join(scratch, "state")
    _arrive(files[:2], live)
    streams.run_log_keyword_counts(spark, live, state, max_files_per_trigger=1)
    _arrive(files[2:], live)
    table = streams.run_log_keyword_counts(spark, live, state)
    assert_same(table.latest(), duck(sf0001), streams.STREAM_LOG_KEYWORD_COUNTS_SQL)


def test_watermarked_counts_close_old_dates_only(spark, sf0001, scratch):
    files, live = _staged_source(f"{sf0001}/watch_features.parquet", scratch, 8, "load_ts")
    _arrive(files, live)
    out = streams.run_daily_item_counts_watermarked(
        spark, live, os.path.join(scratch, "state"), lateness="2 days", max_files_per_trigger=1
    )
    full = {(d, i): n for d, i, n in duck(sf0001).sql(streams.STREAM_SNAPSHOT_ITEM_COUNTS_SQL).fetchall()}
    got = {(r.stat_date, r.item_id): r.n for r in out.collect()}
    assert got, "closed dates must be emitted"
    assert max(d for d, _ in got) < max(d for d, _ in full)
    for key, n in got.items():
        assert n <= full[key]


def test_partitioned_write_replaces_only_rerun_dates(spark, sf0001, scratch):
    out = os.path.join(scratch, "interactions")
    first = {r.stat_date: r.n_rows for r in watch.snapshot_interactions_table_write(spark, sf0001, output=out).collect()}
    others = spark.read.parquet(out).where(F.col("stat_date") != 20260314)
    before = sorted(tuple(r) for r in others.collect())
    again = watch.snapshot_interactions_table_write(
        spark, sf0001, output=out, dates=[20260314], quarantine=os.path.join(scratch, "q2")
    ).collect()
    assert [(r.stat_date, r.n_rows) for r in again] == [(20260314, first[20260314])]
    table = spark.read.parquet(out)
    assert sorted(tuple(r) for r in table.where(F.col("stat_date") != 20260314).collect()) == before
    day = table.where(F.col("stat_date") == 20260314).select("user_id", "item_id", "weight")
    assert sorted(tuple(r) for r in day.collect()) == sorted(
        tuple(r) for r in watch.snapshot_interactions(spark, sf0001).collect()
    )


def test_rerun_date_without_valid_tokens_ends_up_empty(spark, scratch):
    def day_rows(name, rows):
        folder = os.path.join(scratch, name)
        schema = "imei string, feature string, stat_date int, load_ts timestamp"
        spark.createDataFrame([(*r, None) for r in rows], schema).write.parquet(f"{folder}/watch_features.parquet")
        return folder

    out = os.path.join(scratch, "interactions")
    first = watch.snapshot_interactions_table_write(spark, day_rows("a", [("x", "1:1 2:3", 20260301), ("y", "4:2", 20260302)]), output=out)
    assert sorted(map(tuple, first.collect())) == [(20260301, 2), (20260302, 1)]
    again = watch.snapshot_interactions_table_write(spark, day_rows("b", [("y", "4:x", 20260302), ("z", "5:1", 20260303)]), output=out)
    assert [tuple(r) for r in again.collect()] == [(20260303, 1)]
    table = spark.read.parquet(out).select("stat_date", "user_id", "item_id", "weight")
    assert sorted(map(tuple, table.collect())) == [(20260301, 0, 1, 1.0), (20260301, 0, 2, 3.0), (20260303, 0, 5, 1.0)]


def test_catalog_dictionary_takes_new_and_repeated_dates(spark, scratch):
    rows = [("V1", "old", 1, 20260301), ("V2", "b", 2, 20260301), ("V1", "new", 1, 20260302), ("V3", None, 3, 20260303)]
    schema = "code string, name string, column_index bigint, stat_date int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/watch_catalog.parquet")
    out = os.path.join(scratch, "names")
    merged = lambda *dates: sorted(map(tuple, watch.catalog_current_names(spark, scratch, output=out, dates=dates).collect()))
    one, two = (1, "V1", "new", 20260302, 20260302), (2, "V2", "b", 20260301, 20260301)
    assert merged(20260302) == [one]
    one = (1, "V1", "new", 20260301, 20260302)
    assert merged(20260301) == [one, two]
    assert merged(20260301, 20260302) == [one, two]
    assert merged(20260303) == [one, two, (3, "V3", None, 20260303, 20260303)]


def test_member_load_registers_view_and_quarantine(spark, sf0001, scratch):
    table = ratings.member_table_load(spark, sf0001, output=os.path.join(scratch, "m"), quarantine=os.path.join(scratch, "q"))
    assert spark.sql("SELECT count(*) AS n FROM members").first().n == table.count()
    lines = spark.read.parquet(f"{sf0001}/member_lines.parquet").count()
    assert table.count() + spark.read.parquet(os.path.join(scratch, "q")).count() == lines


def test_snapshot_scan_pushes_date_filter_and_prunes_columns(spark, sf0001):
    plan = watch.watch_snapshot_scan(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(stat_date,20260314)" in plan
    assert "load_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_named_top_items_plan_uses_top_k_and_broadcast(spark, sf0001):
    df = watch.snapshot_top_items_named(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_user_ids_survive_repartitioning(spark, sf0001):
    features = spark.read.parquet(f"{sf0001}/watch_features.parquet")
    a = sorted(tuple(r) for r in ix.snapshot_interactions(features, 20260314).collect())
    b = sorted(tuple(r) for r in ix.snapshot_interactions(features.repartition(7), 20260314).collect())
    assert a == b


def test_users_are_counted_without_numbering_them(spark, sf0001):
    for job in (watch.interaction_summary, watch.unit_total_users, watch.unit_weight_users, watch.user_total_weight_histogram, watch.snapshot_profile_report):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "rangepartitioning" not in plan and "ExistingRDD" not in plan and "user_id" not in plan, job.__name__
