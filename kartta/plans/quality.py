"""Data-quality and delivery reports over the located events and GPS reports,
and the current-state table of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartta.functions import tiles as T
from kartta.functions.projection import lonlat_to_grid
from kartta.functions.weekday import weekday_ordinal
from kartta.plans.sql_text import day_sql, in_area_sql
from kartta.session import job_dir
from kartta.sources.inputs import growing_dir
from kartta.sources.tables import SCHEMAS, read_table
from kartta.sources.versioned import BucketedTable

MICROS_PER_DAY = 86_400_000_000.0

# Hash buckets of record_id in the current-state table; a merge rewrites only the buckets it touches.
# For a large table choose about one bucket per gigabyte of current rows; a table keeps the count it
# was created with.
CURRENT_STATE_BUCKETS = 64


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "located_events")


def _municipal_points(spark: SparkSession, base_dir: str) -> DataFrame:
    m = read_table(spark, base_dir, "municipalities").select(F.col("code").alias("municipality"), "name",
                                                            "centre_x", "centre_y")
    return m


def coordinate_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: rows with missing, zero, out-of-area or default-point coordinates."""
    ev = _events(spark, base_dir).select("source_file", "municipality", "x", "y")
    joined = ev.join(_municipal_points(spark, base_dir), "municipality", how="left")
    x, y = F.col("x"), F.col("y")
    both = x.isNotNull() & y.isNotNull()
    return joined.groupBy("source_file").agg(
        F.count("*").alias("n"),
        F.count_if(x.isNull() & y.isNull()).alias("both_null"),
        F.count_if(x.isNull() & y.isNotNull()).alias("x_null_only"),
        F.count_if(y.isNull() & x.isNotNull()).alias("y_null_only"),
        F.count_if((x == 0) & (y == 0)).alias("zero_point"),
        F.count_if(both & ~T.in_valid_area(x, y)).alias("outside"),
        F.count_if((x == F.col("centre_x")) & (y == F.col("centre_y"))).alias("on_default"),
    )


def weekday_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw weekday value (null included) with its count and recognised number."""
    ev = _events(spark, base_dir)
    return ev.groupBy("vkpv").agg(F.count("*").alias("n")).select("vkpv", "n", weekday_ordinal("vkpv").alias("day"))


def weekday_time_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose recognised weekday name disagrees with the ISO weekday of their event time."""
    ev = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    day = weekday_ordinal("vkpv")
    iso = (F.weekday("event_time") + F.lit(1)).cast("int")
    return ev.where((day > 0) & (day != iso)).select("record_id", "received_at", "vkpv", "event_time",
                                                     iso.alias("event_day"))


def duplicate_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered more than once: rows, versions, exact repeats and the arrival range."""
    ev = _events(spark, base_dir).select("record_id", "received_at")
    per_version = ev.groupBy("record_id", "received_at").agg(F.count("*").alias("c"))
    per_record = per_version.groupBy("record_id").agg(
        F.sum("c").alias("rows"),
        F.count("*").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_record.where(F.col("rows") >= 2).select(
        "record_id", "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_repeats"),
        "first_received_at", "last_received_at",
    )


def delay_days(received: str, happened: str):
    """received - happened in fractional days, on wall-clock time (no zone, so no DST jumps)."""
    return F.timestamp_diff("MICROSECOND", F.col(happened), F.col(received)) / F.lit(MICROS_PER_DAY)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month of the event time: events, how many arrived over 7 and 90 days late, worst delay."""
    ev = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    d = delay_days("received_at", "event_time")
    return ev.select(F.date_format("event_time", "yyyy-MM").alias("month"), d.alias("delay")).groupBy("month").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("delay") > 7).alias("late_7d"),
        F.count_if(F.col("delay") > 90).alias("late_90d"),
        F.max("delay").alias("max_delay_days"),
    )


def default_point_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per known municipality: clean events and the share placed exactly on its default point."""
    ev = _events(spark, base_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "municipality", "x", "y"
    )
    joined = ev.join(_municipal_points(spark, base_dir), "municipality", how="inner")
    on = (F.col("x") == F.col("centre_x")) & (F.col("y") == F.col("centre_y"))
    agg = joined.groupBy("municipality", "name").agg(F.count("*").alias("n"), F.count_if(on).alias("on_default"))
    return agg.withColumn("share", F.col("on_default") / F.col("n"))


def gps_status(gps: DataFrame) -> DataFrame:
    """Adds status: missing, nan, outside (projected off the named area) or ok."""
    grid = lonlat_to_grid(gps, x="_gx", y="_gy")
    status = (
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing"))
        .when(F.isnan("lat") | F.isnan("lon"), F.lit("nan"))
        .when(~T.in_valid_area("_gx", "_gy"), F.lit("outside"))
        .otherwise(F.lit("ok"))
    )
    return grid.withColumn("status", status).drop("_gx", "_gy")


def gps_report_validation(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every GPS report's status; reports that are not ok are also written to a quarantine table."""
    gps = read_table(spark, base_dir, "gps_reports")
    checked = gps_status(gps)
    path = quarantine_dir or job_dir(spark, "gps_report_validation", base_dir) + "/quarantine"
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(path)
    return checked.select("report_id", "device", "status")


def delivery_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct records and the event and arrival time ranges."""
    ev = _events(spark, base_dir)
    return ev.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.min("received_at").alias("min_received_at"),
        F.max("received_at").alias("max_received_at"),
    )


def merge_current(rows: DataFrame, placed: list[str]) -> DataFrame:
    """One row per record_id: the one that arrived last, all columns unchanged.

    The rows are already partitioned by ``placed``, columns made from
    record_id, so picking the latest row moves nothing. Of rows that arrived
    at the same time the choice depends on their content only.
    """
    others = [c for c in rows.columns if c not in ("record_id", "received_at", *placed)]
    newest = Window.partitionBy(*placed, "record_id").orderBy(F.desc("received_at"), F.xxhash64(*others))
    return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def current_state_table(spark: SparkSession, root: str, buckets: int = CURRENT_STATE_BUCKETS) -> BucketedTable:
    """The persistent current-state table of located events under ``root``, bucketed by record_id."""
    return BucketedTable(spark, root, "record_id", SCHEMAS["located_events"], merge_current, buckets)


def current_events_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                          buckets: int = CURRENT_STATE_BUCKETS) -> DataFrame:
    """Merges all located events into the persistent current-state table and returns that table.

    The table lives in ``table_dir`` (by default in the shared work area),
    split into hash buckets of record_id. A merge adds its rows to the buckets
    they fall in, in a new version folder, and then commits; a crash
    mid-write leaves the previous version intact, and merging the same rows
    again gives the same table.
    """
    root = table_dir or growing_dir(spark, "current_events_upsert", base_dir, "located_events")
    store = current_state_table(spark, root, buckets)
    return store.merge(_events(spark, base_dir), merge_current)


# Reference SQL (DuckDB, over views named after the tables) stating what each job returns.

COORDINATE_QUALITY_REPORT_SQL = f"""
SELECT e.source_file, count(*) AS n,
       count(*) FILTER (WHERE x IS NULL AND y IS NULL) AS both_null,
       count(*) FILTER (WHERE x IS NULL AND y IS NOT NULL) AS x_null_only,
       count(*) FILTER (WHERE y IS NULL AND x IS NOT NULL) AS y_null_only,
       count(*) FILTER (WHERE x = 0 AND y = 0) AS zero_point,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND NOT {in_area_sql()}) AS outside,
       count(*) FILTER (WHERE x = m.centre_x AND y = m.centre_y) AS on_default
FROM located_events e LEFT JOIN municipalities m ON m.code = e.municipality
GROUP BY e.source_file
"""

WEEKDAY_VALUE_REPORT_SQL = f"""
SELECT vkpv, count(*) AS n, CAST({day_sql()} AS INTEGER) AS day FROM located_events GROUP BY vkpv
"""

WEEKDAY_TIME_MISMATCH_SQL = f"""
SELECT record_id, received_at, vkpv, event_time, CAST(isodow(event_time) AS INTEGER) AS event_day
FROM located_events
WHERE event_time IS NOT NULL AND {day_sql()} > 0 AND {day_sql()} <> isodow(event_time)
"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT record_id, count(*) AS rows, count(DISTINCT received_at) AS versions,
       count(*) - count(DISTINCT received_at) AS exact_repeats,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM located_events GROUP BY record_id HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT strftime(event_time, '%Y-%m') AS month,
                  date_diff('microsecond', event_time, received_at) / 86400000000.0 AS delay
           FROM located_events WHERE event_time IS NOT NULL)
SELECT month, count(*) AS n, count(*) FILTER (WHERE delay > 7) AS late_7d,
       count(*) FILTER (WHERE delay > 90) AS late_90d, max(delay) AS max_delay_days
FROM d GROUP BY month
"""

DEFAULT_POINT_SHARE_SQL = """
SELECT e.municipality, m.name, count(*) AS n,
       count(*) FILTER (WHERE e.x = m.centre_x AND e.y = m.centre_y) AS on_default,
       count(*) FILTER (WHERE e.x = m.centre_x AND e.y = m.centre_y) / count(*) AS share
FROM located_events e JOIN municipalities m ON m.code = e.municipality
WHERE e.x IS NOT NULL AND e.y IS NOT NULL
GROUP BY e.municipality, m.name
"""

DELIVERY_FILE_SUMMARY_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT record_id) AS records,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       min(received_at) AS min_received_at, max(received_at) AS max_received_at
FROM located_events GROUP BY source_file
"""

CURRENT_EVENTS_UPSERT_SQL = """
SELECT DISTINCT record_id, source_file, x, y, vkpv, municipality, place_text, event_time, received_at
FROM located_events
QUALIFY received_at = max(received_at) OVER (PARTITION BY record_id)
"""
