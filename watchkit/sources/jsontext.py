"""Schema inference for a column of JSON texts.

``spark.read.json`` accepts only paths. For JSON that already sits in a
column, the schema is inferred with one distributed aggregation
(``schema_of_variant_agg`` over ``parse_json``), then applied with
``from_json``. Only the merged schema string reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OBJECT = re.compile(r"^OBJECT<(.*)>$", re.S)


def _spark_type(variant_type: str) -> str:
    """Spark SQL type name for a scalar variant type; fractions become double."""
    t = variant_type.strip().upper()
    if t.startswith("DECIMAL") or t in ("DOUBLE", "FLOAT"):
        return "double"
    mapping = {"BIGINT": "bigint", "INT": "bigint", "SMALLINT": "bigint", "TINYINT": "bigint",
               "BOOLEAN": "boolean", "STRING": "string", "VOID": "string", "DATE": "date",
               "TIMESTAMP": "timestamp"}
    return mapping.get(t, "string")


def _split_top(fields: str) -> list[str]:
    out, depth, cur = [], 0, []
    for ch in fields:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return [f for f in (s.strip() for s in out) if f]


def infer_flat_schema(texts: DataFrame, column: str = "json") -> list[tuple[str, str]]:
    """``[(field, spark_type), ...]`` inferred over every text, sorted by field name."""
    merged = texts.agg(F.schema_of_variant_agg(F.parse_json(F.col(column))).alias("s")).first()["s"]
    if merged in (None, "VOID"):
        return []
    m = _OBJECT.match(merged)
    if not m:
        raise ValueError(f"expected JSON objects, inferred {merged}")
    fields = []
    for part in _split_top(m.group(1)):
        name, _, vtype = part.partition(":")
        fields.append((name.strip().strip("`"), _spark_type(vtype)))
    return sorted(fields)


def describe_schema(spark: SparkSession, fields: list[tuple[str, str]]) -> DataFrame:
    """``col_name, data_type, comment`` rows, as ``DESCRIBE`` shows a table."""
    return spark.createDataFrame([(n, t, None) for n, t in fields], "col_name string, data_type string, comment string")


def parse_json_texts(texts: DataFrame, fields: list[tuple[str, str]], column: str = "json") -> DataFrame:
    """Typed columns from the JSON texts under the inferred schema."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in fields)
    return texts.select(F.from_json(F.col(column), ddl).alias("_r")).select("_r.*")
