"""Repeatable pseudo-random numbers derived from row content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) from the MD5 digest of ``seed:key1:key2...``.

    The first 8 hex digits of the digest are read as an unsigned 32-bit
    integer and divided by 2^32. The value depends only on the keys, so it is
    the same under any partitioning and in any engine that has MD5; rows with
    equal keys always get equal values.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)
