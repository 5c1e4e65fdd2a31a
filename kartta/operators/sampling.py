"""Reproducible samples and previews of point tables.

The hash order ranks rows by the MD5 of ``'<seed>:<record_id>'``: a fixed,
uniform shuffle that any engine can recompute. Taking its first k rows is a
top-k (each task keeps k rows, one merge), not a sort of the whole table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartta.operators.lloyd import Model


def hash_order(seed: int, id_col: str = "record_id", tie_cols: tuple[str, ...] = ("received_at",)) -> list[Column]:
    """Sort keys of the seeded hash order: md5 text, then the id, then ``tie_cols``."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return [key, F.col(id_col)] + [F.col(c) for c in tie_cols]


def seed_sample(points: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """The first ``k`` points in hash order (all when fewer), with rank 1..k."""
    top = points.orderBy(*hash_order(seed)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*hash_order(seed))).cast("int"))


def seed_sample_per_group(points: DataFrame, group: str, k: int, seed: int = 1) -> DataFrame:
    """The first ``k`` points of every group in hash order, with rank 1..k.

    The filter on the row number lets Spark keep only k rows per group in
    each task before the shuffle, so a hot group costs no more than a cold one.
    """
    w = Window.partitionBy(group).orderBy(*hash_order(seed))
    return points.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def models_from_seeds(seed_rows: list, features: list[str], key: int = 0,
                      group: int | None = None) -> Model:
    """A model whose centres are the given rows (ordered by rank), cluster = rank - 1."""
    rows = sorted(seed_rows, key=lambda r: r["rank"])
    centres = np.array([[float(r[f]) for f in features] for r in rows], dtype=np.float64).reshape(len(rows), len(features))
    clusters = np.array([r["rank"] - 1 for r in rows], dtype=np.int64)
    return Model(key=key, clusters=clusters, centres=centres, group=group)


def first_rows(points: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order``, with rank 1..n."""
    top = points.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
