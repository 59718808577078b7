"""Jobs over the item catalogue: its history and its titles."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchkit.operators import catalog as cat
from watchkit.plans.watch import DEFAULT_DATE
from watchkit.runtime import read_table, work_path
from watchkit.streaming.tables import VersionedTable


def add_catalog_date(history: VersionedTable, catalog: DataFrame, date: int) -> None:
    """Add one date to a stored name history: the latest stored one again, or a later one."""
    stored = history.latest_id()
    if stored is not None:
        latest = history.latest().agg(F.max("last_seen")).first()[0]
        if latest is not None and date < latest:
            raise ValueError(f"date {date} is earlier than {latest}, the latest in the history")
    history.merge(0 if stored is None else stored + 1, catalog.where(F.col("stat_date") == date), cat.extend_versions)


def catalog_name_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every item's past and current code and name, kept in a stored table.

    The table lies at ``output`` or in a fresh folder below the checkpoint folder.
    A new one starts with all dates but the last at once. Dates from the latest
    stored one on are then added one by one, each writing a new version of the
    table. The list of dates reaches the driver, one value per date.
    """
    catalog = read_table(spark, data_dir, "watch_catalog")
    history = VersionedTable(spark, output or work_path(spark, "catalog_name_history"), cat.VERSION_SCHEMA)
    dates = [r[0] for r in catalog.select("stat_date").distinct().orderBy("stat_date").collect()]
    if history.latest_id() is None and len(dates) > 1:
        history.merge(0, catalog.where(F.col("stat_date") < dates[-1]), lambda _, rows: cat.item_versions(rows))
        dates = dates[-1:]
    elif history.latest_id() is not None:
        latest = history.latest().agg(F.max("last_seen")).first()[0]
        dates = [d for d in dates if latest is None or d >= latest]
    for date in dates:
        add_catalog_date(history, catalog, date)
    return history.latest()


CATALOG_NAME_HISTORY_SQL = """
WITH entries AS (
    SELECT column_index, stat_date, max(code) AS code, max(name) AS name FROM watch_catalog GROUP BY 1, 2
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY column_index ORDER BY stat_date)
            - row_number() OVER (PARTITION BY column_index, code, name ORDER BY stat_date) AS run
    FROM entries
), versions AS (
    SELECT column_index, min(stat_date) AS valid_from, max(stat_date) AS last_seen, code, name, count(*) AS n_dates
    FROM numbered GROUP BY column_index, code, name, run
)
SELECT *, last_seen = max(last_seen) OVER (PARTITION BY column_index) AS is_current FROM versions
"""


def catalog_title_groups(
    spark: SparkSession, data_dir: str, date: int = DEFAULT_DATE, key: Callable[[pd.Series], pd.Series] = cat.title_key
) -> DataFrame:
    """Items of one date whose titles agree after ``key``, by default whatever their case, width and blanks."""
    return cat.title_groups(read_table(spark, data_dir, "watch_catalog"), date, key)
