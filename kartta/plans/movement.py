"""Jobs over the histories of GPS devices: when they moved or stood still, and which events they were close to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.functions.projection import lonlat_to_grid
from kartta.functions.tiles import in_valid_area
from kartta.operators.ordered import with_previous, with_running_count
from kartta.operators.within import pairs_within, wall_micros
from kartta.sources.tables import read_table

MINUTE = 60_000_000  # microseconds


def located_reports(gps: DataFrame) -> DataFrame:
    """GPS reports with a position inside the tile area: report_id, device, reported_at, x, y, t (microseconds)."""
    known = gps.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    return lonlat_to_grid(known).where(in_valid_area("x", "y")).select(
        "report_id", "device", "reported_at", "x", "y", wall_micros("reported_at").alias("t"))


def latest_records(events: DataFrame) -> DataFrame:
    """The latest delivered row of every record.

    Each column is picked by itself, so Spark reads and shuffles only those that are used afterwards.
    """
    return events.groupBy("record_id").agg(*(F.max_by(c, "received_at").alias(c) for c in events.columns if c != "record_id"))


def trips_and_stays(reports: DataFrame, metres: float = 1000, minutes: int = 30, gap_hours: int = 24) -> DataFrame:
    """Splits every device's history into trips and stays: device, kind, start_at, end_at, steps, distance.

    ``reports`` are as ``located_reports`` gives them. A step joins successive reports at most ``gap_hours`` apart. A stay is a longest
    unbroken chain of steps of at most ``metres`` each that lasts at least ``minutes``; a trip is a longest
    unbroken chain of steps outside stays. A busy device's history is split by hours over many tasks.
    """
    timed = reports.withColumn("hour", F.expr(f"t div {60 * MINUTE}"))
    order = ["t", "report_id"]
    rows = with_previous(timed, "device", "hour", order, ["x", "y", "t", "reported_at"])
    distance = F.hypot(F.col("x") - F.col("previous.x"), F.col("y") - F.col("previous.y"))
    joined = F.coalesce(F.col("t") - F.col("previous.t") <= gap_hours * 60 * MINUTE, F.lit(False))
    steps = rows.withColumn("joined", joined).withColumn("distance", F.when(F.col("joined"), distance)).withColumn(
        "short", F.coalesce(F.col("distance") <= metres, F.lit(False)))

    # Short steps with no other row between them share a number; every other row is alone for now.
    numbered = with_running_count(steps, "device", "hour", order, ~F.col("short"), "run")
    alone = F.when(~F.col("short"), F.col("report_id"))
    runs = numbered.groupBy("device", "run", "short", "joined", alone.alias("alone")).agg(
        F.min(F.struct(*order)).alias("first"), F.min("previous.t").alias("from_t"), F.max("t").alias("to_t"),
        F.min("previous.reported_at").alias("start_at"), F.max("reported_at").alias("end_at"),
        F.count("*").alias("steps"), F.sum("distance").alias("distance"))
    stay = F.col("short") & (F.col("to_t") - F.col("from_t") >= minutes * MINUTE)
    parts = runs.withColumn("stay", stay).select(
        "*", "first.*", F.expr(f"first.t div {60 * MINUTE}").alias("hour")).drop("first")

    # What lies between two stays or breaks is one trip.
    chained = with_running_count(parts, "device", "hour", order, F.col("stay") | ~F.col("joined"), "chain")
    return chained.where("joined").groupBy("device", "chain", "stay").agg(
        F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"), F.sum("steps").alias("steps"),
        F.sum("distance").alias("distance")).select(
        "device", F.when(F.col("stay"), "stay").otherwise("trip").alias("kind"), "start_at", "end_at", "steps", "distance")


def device_trips_and_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each GPS device moved, how far, and when it stood still."""
    return trips_and_stays(located_reports(read_table(spark, base_dir, "gps_reports")))


def gps_event_witnesses(spark: SparkSession, base_dir: str, metres: float = 5000, minutes: int = 60) -> DataFrame:
    """GPS reports near an event around the time it happened: record_id, report_id, device, distance, seconds.

    An event is its record's latest row; ``seconds`` is negative when the report came before the event.
    """
    events = latest_records(read_table(spark, base_dir, "located_events")).select(
        "record_id", "x", "y", wall_micros("event_time").alias("t"))
    reports = located_reports(read_table(spark, base_dir, "gps_reports")).drop("reported_at")
    return pairs_within(events, reports, metres, minutes * MINUTE).select(
        "record_id", "report_id", "device", "distance", (F.col("later") / 1_000_000).alias("seconds"))
