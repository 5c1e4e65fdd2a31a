"""Centre sets: small, driver-side lists of cluster centres.

A centre set is the one thing the clustering jobs hold on the driver. It is
bounded by its k, never by the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartta.functions.weekday import WEEKDAY_RADIUS, WEEK_LENGTH


@dataclass(frozen=True)
class CentreSet:
    """Centres of one run: cluster ids (ascending) and a k x d coordinate matrix."""

    run_id: int
    clusters: np.ndarray
    centres: np.ndarray
    days: tuple | None = None

    @property
    def dims(self) -> int:
        return int(self.centres.shape[1])

    @property
    def k(self) -> int:
        return int(self.centres.shape[0])


def day_sin_cos(day: int, radius: float = WEEKDAY_RADIUS) -> tuple[float, float]:
    a = 2.0 * math.pi * day / WEEK_LENGTH
    return radius * math.sin(a), radius * math.cos(a)


def load_centre_set(centre_sets: DataFrame, run_id: int) -> CentreSet:
    """Collects run ``run_id``; it is 4-D (x, y, sin, cos of its day) when no day is null, else 2-D."""
    rows = (
        centre_sets.where(F.col("run_id") == F.lit(run_id))
        .select("cluster", "x", "y", "day")
        .collect()
    )
    if not rows:
        raise ValueError(f"run {run_id} has no centres")
    rows = sorted(rows, key=lambda r: r["cluster"])
    four_d = all(r["day"] is not None for r in rows)
    coords = []
    for r in rows:
        if four_d:
            s, c = day_sin_cos(r["day"])
            coords.append((r["x"], r["y"], s, c))
        else:
            coords.append((r["x"], r["y"]))
    return CentreSet(
        run_id=run_id,
        clusters=np.array([r["cluster"] for r in rows], dtype=np.int64),
        centres=np.array(coords, dtype=np.float64),
        days=tuple(r["day"] for r in rows) if four_d else None,
    )


def run_ids(centre_sets: DataFrame, kind_prefix: str | None = None) -> list[int]:
    """Run ids of the stored sets, optionally those whose kind starts with ``kind_prefix``."""
    df = centre_sets
    if kind_prefix is not None:
        df = df.where(F.col("run_kind").startswith(kind_prefix))
    return sorted(r[0] for r in df.select("run_id").distinct().collect())


def latest_run(centre_sets: DataFrame, kind: str) -> int:
    """Id of the most recently finished run of ``kind``."""
    row = (
        centre_sets.where(F.col("run_kind") == F.lit(kind))
        .orderBy(F.col("created_at").desc(), F.col("run_id").desc())
        .select("run_id")
        .first()
    )
    if row is None:
        raise ValueError(f"no run of kind {kind!r}")
    return int(row[0])
