"""Per-row feature jobs over the located events: coordinate filters and weekday encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartta.functions.weekday import cyclic_cos, cyclic_decode, cyclic_sin, weekday_ordinal
from kartta.operators import points as P
from kartta.operators.sampling import first_rows
from kartta.plans.sql_text import clean_points_cte, cos_sql, day_sql, sin_sql
from kartta.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "located_events")


def points_any_coordinate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with at least one coordinate: record_id, received_at, x, y (doubles), vkpv."""
    return P.points_any_coordinate(_events(spark, base_dir))


def points_both_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with both coordinates: record_id, received_at, x, y (doubles), vkpv."""
    return P.points_both_coordinates(_events(spark, base_dir))


def weekday_ordinal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with its weekday number (Monday = 1, anything unrecognised = 0)."""
    ev = _events(spark, base_dir)
    return ev.select("record_id", "received_at", "vkpv", weekday_ordinal("vkpv").alias("day"))


def weekday_cyclic_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event's weekday on a 450 km circle: record_id, received_at, day, sin, cos."""
    ev = _events(spark, base_dir).select("record_id", "received_at", weekday_ordinal("vkpv").alias("day"))
    return ev.withColumns({"sin": cyclic_sin("day"), "cos": cyclic_cos("day")})


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean points as four-value vectors [x, y, sin, cos]."""
    return P.feature_vectors(_events(spark, base_dir))


def feature_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean points by record_id and arrival, with their encoded features."""
    f = P.clean_features(_events(spark, base_dir))
    top = first_rows(f, n, ["record_id", "received_at"])
    return top.select("rank", "record_id", "x", "y", "day", "sin", "cos")


def municipality_typical_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circular mean weekday of each municipality's events, decoded back to a day."""
    ev = _events(spark, base_dir).select("municipality", weekday_ordinal("vkpv").alias("day"))
    per = ev.groupBy("municipality").agg(
        F.count("*").alias("n"),
        F.avg(cyclic_sin("day")).alias("mean_sin"),
        F.avg(cyclic_cos("day")).alias("mean_cos"),
    )
    names = read_table(spark, base_dir, "municipalities").select(F.col("code").alias("municipality"), "name")
    out = per.join(names, "municipality", how="left")
    return out.select("municipality", "name", "n", "mean_sin", "mean_cos",
                      cyclic_decode("mean_sin", "mean_cos").alias("day"))


def municipality_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per municipality and weekday number: events and their share of the municipality's events."""
    ev = _events(spark, base_dir).select("municipality", weekday_ordinal("vkpv").alias("day"))
    counts = ev.groupBy("municipality", "day").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("municipality"))
    shares = counts.withColumn("share", F.col("n") / total)
    names = read_table(spark, base_dir, "municipalities").select(F.col("code").alias("municipality"), "name")
    return shares.join(names, "municipality", how="left").select(
        "municipality", "name", "day", "n", "share"
    )


# Reference SQL (DuckDB, over views named after the tables) stating what each job returns.

POINTS_ANY_COORDINATE_SQL = """
SELECT record_id, received_at, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, vkpv
FROM located_events WHERE x IS NOT NULL OR y IS NOT NULL
"""

POINTS_BOTH_COORDINATES_SQL = """
SELECT record_id, received_at, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, vkpv
FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL
"""

WEEKDAY_ORDINAL_SQL = f"""
SELECT record_id, received_at, vkpv, CAST({day_sql()} AS INTEGER) AS day FROM located_events
"""

WEEKDAY_CYCLIC_ENCODE_SQL = f"""
WITH d AS (SELECT record_id, received_at, CAST({day_sql()} AS INTEGER) AS day FROM located_events)
SELECT record_id, received_at, day, {sin_sql()} AS sin, {cos_sql()} AS cos FROM d
"""

FEATURE_VECTORS_SQL = f"""
WITH {clean_points_cte()}
SELECT record_id, received_at, [x, y, sin, cos] AS features FROM feat
"""

FEATURE_PREVIEW_SQL = f"""
WITH {clean_points_cte()}
SELECT CAST(row_number() OVER (ORDER BY record_id, received_at) AS INTEGER) AS rank, record_id, x, y,
       CAST(day AS INTEGER) AS day, sin, cos
FROM feat ORDER BY record_id, received_at LIMIT 20
"""

MUNICIPALITY_TYPICAL_WEEKDAY_SQL = f"""
WITH d AS (SELECT municipality, {day_sql()} AS day FROM located_events),
m AS (SELECT municipality, count(*) AS n, avg({sin_sql()}) AS mean_sin, avg({cos_sql()}) AS mean_cos
      FROM d GROUP BY municipality),
a AS (SELECT m.*, k AS day, ({sin_sql('k')} - mean_sin) * ({sin_sql('k')} - mean_sin)
             + ({cos_sql('k')} - mean_cos) * ({cos_sql('k')} - mean_cos) AS dist
      FROM m, range(1, 8) t(k))
SELECT a.municipality, mu.name, a.n, a.mean_sin, a.mean_cos, CAST(arg_min(a.day, (a.dist, a.day)) AS INTEGER) AS day
FROM a LEFT JOIN municipalities mu ON mu.code = a.municipality
GROUP BY a.municipality, mu.name, a.n, a.mean_sin, a.mean_cos
"""

MUNICIPALITY_WEEKDAY_PROFILE_SQL = f"""
WITH d AS (SELECT municipality, CAST({day_sql()} AS INTEGER) AS day FROM located_events),
c AS (SELECT municipality, day, count(*) AS n FROM d GROUP BY ALL)
SELECT c.municipality, mu.name, c.day, c.n, c.n / sum(c.n) OVER (PARTITION BY c.municipality) AS share
FROM c LEFT JOIN municipalities mu ON mu.code = c.municipality
"""
