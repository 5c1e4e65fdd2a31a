"""Point tables: the coordinate filters and the clustering feature columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartta.functions.weekday import with_weekday_features

FEATURES_2D = ("x", "y")
FEATURES_4D = ("x", "y", "sin", "cos")


def points_any_coordinate(events: DataFrame) -> DataFrame:
    """Rows with at least one coordinate, x and y widened to double (nulls kept)."""
    return events.where(F.col("x").isNotNull() | F.col("y").isNotNull()).select(
        "record_id", "received_at", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"), "vkpv"
    )


def points_both_coordinates(events: DataFrame) -> DataFrame:
    """Rows with both coordinates, x and y widened to double; the input of every fit.

    Repeated rows, corrections, (0, 0) and out-of-area points all stay: the
    fits count every delivered row as it stands.
    """
    return events.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "record_id", "received_at", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"), "vkpv"
    )


def clean_features(events: DataFrame) -> DataFrame:
    """Clean points with the weekday number and its circle coordinates:
    record_id, received_at, x, y, vkpv, day, sin, cos."""
    return with_weekday_features(points_both_coordinates(events))


def feature_vectors(events: DataFrame) -> DataFrame:
    """record_id, received_at and features = [x, y, sin, cos] per clean point."""
    f = clean_features(events)
    return f.select("record_id", "received_at", F.array(*[F.col(c) for c in FEATURES_4D]).alias("features"))
