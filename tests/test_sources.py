"""Round trips through the file readers, catalog tables and generic operators."""

from __future__ import annotations

import gzip
import os

import pandas as pd
from pyspark.sql import functions as F

from watchkit.operators import transforms
from watchkit.plans import ratings as plans_ratings
from watchkit.plans import watch
from watchkit.sources import files, ratings


def test_text_and_gzip_round_trip(spark, scratch):
    # Made-up log lines for the test.
    lines = ["alpha beta", "", "Beta", "gamma a"]
    with open(os.path.join(scratch, "log.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(scratch, "log.txt.gz"), "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    plain = sorted(r.line for r in files.text_lines(spark, os.path.join(scratch, "log.txt")).collect())
    zipped = sorted(r.line for r in files.gzip_text_lines(spark, os.path.join(scratch, "log.txt.gz"), 3).collect())
    assert plain == zipped == sorted(lines)
    hits = transforms.filter_contains(files.text_lines(spark, os.path.join(scratch, "log.txt")), "line", "a")
    assert transforms.row_count(hits).first().n == 3


def test_csv_typed_ignores_extra_fields(spark, scratch):
    path = os.path.join(scratch, "users.csv")
    with open(path, "w") as fh:
        fh.write('1,Ann,extra\n2,"Bo\n')
    rows = sorted(tuple(r) for r in files.csv_typed(spark, path, "id int, name string").collect())
    assert rows == [(1, "Ann"), (2, '"Bo')]


def test_json_files_and_describe(spark, scratch):
    texts = ratings.ratings_to_json(spark.createDataFrame([(1, 2, 3.0), (1, 3, 3.5)], ratings.RATING_SCHEMA))
    path = os.path.join(scratch, "ratings_json")
    texts.write.text(path)
    df = files.json_records(spark, path)
    assert df.columns == ["fromUserId", "rating", "toUserId"]
    df.createOrReplaceTempView("ratings_json_view")
    desc = {r.col_name: r.data_type for r in files.describe(spark, "ratings_json_view").collect()}
    assert desc == {"fromUserId": "bigint", "rating": "double", "toUserId": "bigint"}


def test_catalog_table_snapshot_prunes_partitions(spark, scratch):
    rows = files.table_from_rows(
        spark, [("V1", "a", 1, 20260301), ("V2", "b", 2, 20260302)], "code string, name string, column_index bigint, stat_date int"
    )
    name = f"catalog_{os.path.basename(scratch).replace('-', '_')}"
    files.save_partitioned_table(rows, name)
    snap = files.catalog_snapshot(spark, name, ["name", "column_index"], 20260302)
    assert [tuple(r) for r in snap.collect()] == [("b", 2)]
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "20260302" in plan
    latest = watch.catalog_table_snapshot(spark, name, 20260302)
    assert latest.columns == ["column_index", "name", "code"] and [tuple(r) for r in latest.collect()] == [(2, "b", "V2")]


def test_sql_views_projection_preview_and_udf(spark):
    users = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id int, name string")
    out = files.sql_over_views(spark, {"people": users}, "SELECT name FROM people WHERE id > 1")
    assert sorted(r.name for r in out.collect()) == ["b", "c"]
    assert transforms.project_columns(users, {"name": "label"}).columns == ["label"]
    assert [r.id for r in transforms.preview_rows(users, 2, ["id"]).collect()] == [1, 2]
    assert transforms.lookup_by_key(users, "id", 2).first().name == "b"

    def plus_one(s: pd.Series) -> pd.Series:
        return s + 1.0

    sales = spark.createDataFrame([(1, 2.0), (2, None)], "id int, sales double")
    got = transforms.scalar_udf(sales, "sales", plus_one, "double", "sales_plus_one")
    assert got.columns == ["id", "sales_plus_one"]
    assert sorted((r.id, r.sales_plus_one) for r in got.collect()) == [(1, 3.0), (2, None)]
    assert got.where(F.col("sales_plus_one").isNull()).count() == 1


def test_rating_files_scan_reads_gzip_lines_like_the_table(spark, scratch):
    # Made-up rating lines for the test: valid, padded, short and non-numeric ones.
    lines = ["1,2,7", " 3 , 4 ,7.5\r", "5,6,8,web", "", "a,2,3", "1,2,", "9,9,1e3"]
    with gzip.open(os.path.join(scratch, "ratings.csv.gz"), "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted(tuple(r) for r in plans_ratings.rating_files_typed_scan(spark, scratch, 4).collect())
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    expected = sorted(tuple(r) for r in ratings.typed_ratings(ratings.classify_rating_lines(table)).collect())
    assert got == expected == [(1, 2, 7.0), (3, 4, 7.5), (5, 6, 8.0)]
