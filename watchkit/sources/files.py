"""Readers for plain files and catalog tables, and SQL over named views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.sources.sinks import cluster_for_partitioned_write


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``line`` per text line of the files at ``path``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def gzip_text_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Lines of gzip-compressed text files, spread over ``partitions`` tasks.

    A gzip file cannot be split, so each file is read by one task; the rows
    are redistributed right after reading so later stages run in parallel.
    """
    lines = text_lines(spark, path)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(parts)


def csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless comma-separated files read by position under ``schema``.

    Quotes are not interpreted (fields are split on every comma) and extra
    fields are ignored; a field that does not fit its type becomes null.
    Use the line classifiers in :mod:`watchkit.sources.ratings` and
    :mod:`watchkit.sources.members` to keep invalid lines with a reason.
    """
    return spark.read.csv(path, schema=schema, header=False, quote="", mode="PERMISSIVE")


def json_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files with an inferred schema (fields sorted, integers as bigint)."""
    return spark.read.json(path)


def save_partitioned_table(df: DataFrame, table: str, partition: str = "stat_date", path: str | None = None) -> None:
    """Store ``df`` as a catalog table partitioned by ``partition``; fails if it exists.

    With ``path`` the table's files live there (an external table) instead
    of the session's warehouse folder. Rows are clustered first, so each
    partition value is written by a bounded number of tasks and files.
    """
    writer = cluster_for_partitioned_write(df, partition).write.mode("errorifexists").partitionBy(partition)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def catalog_snapshot(
    spark: SparkSession, table: str, columns: Sequence[str], date: int, partition: str = "stat_date"
) -> DataFrame:
    """Chosen columns of one date of a catalog table; the date prunes partitions."""
    return spark.table(table).where(F.col(partition) == F.lit(date)).select(*columns)


def table_from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A distributed table from in-memory rows under an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register ``views`` under their names for this session, then run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def describe(spark: SparkSession, name: str) -> DataFrame:
    """A table's or view's schema as rows ``col_name, data_type, comment``."""
    return spark.sql(f"DESCRIBE {name}")
