"""Ordered calculations over keys of any size.

A window over a whole key puts all its rows into one task. Here a key's rows are split into parts that follow each
other in the order (the hours of a device's history, say); windows run within parts, and what one part
hands on to the next is worked out from one row for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, part: str, order: list[str], columns: list[str]) -> DataFrame:
    """Adds ``previous``: ``columns`` of the row before, as a struct; null for a key's first row."""
    last = rows.groupBy(key, part).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    carried = last.select(key, part, F.lag("_last").over(Window.partitionBy(key).orderBy(part)).alias("_carried"))
    here = F.lag(F.struct(*columns)).over(Window.partitionBy(key, part).orderBy(*order))
    return rows.withColumn("_here", here).join(carried, [key, part]).withColumn(
        "previous", F.coalesce("_here", "_carried")).drop("_here", "_carried")


def with_running_count(rows: DataFrame, key: str, part: str, order: list[str], condition: Column, name: str) -> DataFrame:
    """Adds ``name``: how many of a key's rows up to and including this one meet ``condition``."""
    marked = rows.withColumn("_one", F.when(condition, 1).otherwise(0))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(key, part).agg(F.sum("_one").alias("_sum")).select(
        key, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    here = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("_here", F.sum("_one").over(here)).join(carried, [key, part]).withColumn(
        name, F.col("_here") + F.col("_before")).drop("_one", "_here", "_before")
