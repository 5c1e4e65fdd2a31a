"""What the events show together: double reports, map tiles and weeks with more events than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartta.functions.tiles import cell_east, cell_north, full_name_from_cells, in_valid_area
from kartta.operators.components import connected_components
from kartta.operators.within import pairs_within, wall_micros
from kartta.plans.movement import MINUTE, latest_records
from kartta.sources.tables import read_table


def same_event_records(spark: SparkSession, base_dir: str, metres: float = 1000, minutes: int = 60) -> DataFrame:
    """Records that describe the same event under different numbers: record_id, event, records.

    Records match when they are at most ``metres`` and ``minutes`` apart, and chains of matches are one event, named by
    its lowest record_id. Records at one place and time are compared once. Those of one small cell all match, so they
    are linked to its lowest record only, and matches between cells link these lowest records.
    """
    latest = latest_records(read_table(spark, base_dir, "located_events")).where(
        in_valid_area("x", "y") & F.col("event_time").isNotNull())
    same = Window.partitionBy("x", "y", "t")
    records = latest.select("record_id", "x", "y", wall_micros("event_time").alias("t")).withColumns(
        {"place": F.min("record_id").over(same), "here": F.count("*").over(same)}).checkpoint()
    side = metres / 1.5  # less than metres / sqrt(2), so that a cell's corners are within reach of each other
    cell = [F.floor(F.col("x") / side), F.floor(F.col("y") / side), F.expr(f"floor(t / {minutes * MINUTE})")]
    places = records.where("record_id = place").select(
        "place", "x", "y", "t", F.min("place").over(Window.partitionBy(*cell)).alias("lowest")).checkpoint()
    inside = places.where("place <> lowest").select(F.col("place").alias("a"), F.col("lowest").alias("b"))
    across = pairs_within(places.select(F.col("lowest").alias("a"), "x", "y", "t"),
                          places.select(F.col("lowest").alias("b"), "x", "y", "t"), metres, minutes * MINUTE, forward=True)
    found = connected_components(inside.unionAll(across.where("a <> b").select("a", "b")))
    members = found.unionAll(found.select(F.col("component").alias("node"), "component").distinct())
    named = records.select("record_id", "place", "here").join(members, F.col("place") == F.col("node"), "left").where(
        "component is not null or here > 1").select("record_id", F.coalesce("component", "place").alias("event"))
    sizes = named.groupBy("event").agg(F.count("*").alias("records"))
    return named.join(sizes, "event").select("record_id", "event", "records")


def hotspot_significance(spark: SparkSession, base_dir: str, false_share: float = 0.05) -> DataFrame:
    """Map tiles whose surroundings hold significantly more events than the map as a whole: tile, n, around, z.

    Compares each 3 km tile and its neighbours with all tiles that hold events (the Getis-Ord statistic), and keeps
    the share of chance finds among the reported tiles at ``false_share`` at most (Benjamini and Hochberg's rule).
    After the first count the work depends on the number of tiles, at most 133,120, not on that of events.
    """

    def upper_tail(batches):
        import math

        import pyarrow as pa

        for b in batches:
            p = [1.0 if z is None else math.erfc(z / math.sqrt(2)) / 2 for z in b.column("z").to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(p, pa.float64())], [*b.schema.names, "p"])

    events = read_table(spark, base_dir, "located_events").where(in_valid_area("x", "y"))
    tiles = events.groupBy(cell_east("x").cast("long").alias("e"), cell_north("y").cast("long").alias("m")).agg(
        F.count("*").alias("n")).checkpoint()
    total = tiles.agg(F.count("*").cast("double").alias("tiles"), F.avg("n").alias("mean"), F.stddev_pop("n").alias("deviation"))
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    shared = tiles.withColumn("s", F.explode(steps)).groupBy(
        (F.col("e") + F.col("s.i")).alias("e"), (F.col("m") + F.col("s.j")).alias("m")).agg(
        F.count("*").alias("w"), F.sum("n").alias("around"))
    spread = F.col("deviation") * F.sqrt((F.col("tiles") * F.col("w") - F.col("w") * F.col("w")) / (F.col("tiles") - 1))
    scored = tiles.join(shared, ["e", "m"]).join(F.broadcast(total)).withColumn(
        "z", F.when(spread > 0, (F.col("around") - F.col("w") * F.col("mean")) / spread)).select("e", "m", "n", "around", "z", "tiles")
    tested = scored.mapInArrow(upper_tail, "e long, m long, n long, around long, z double, tiles double, p double")
    ranked = tested.withColumn("rank", F.row_number().over(Window.orderBy("p")))
    passing = F.max(F.when(F.col("p") <= false_share * F.col("rank") / F.col("tiles"), F.col("rank"))).over(Window.partitionBy())
    return ranked.withColumn("last", passing).where("rank <= last").select(
        full_name_from_cells("e", "m").alias("tile"), "n", "around", "z")


def municipality_unusual_weeks(spark: SparkSession, base_dir: str, chance: float = 0.001) -> DataFrame:
    """Weeks with far more or fewer events than usual for the season: municipality, week_start, n, expected, kind.

    ``expected`` is the mean of the same season's weeks (up to two weeks earlier or later) in the municipality's other
    years, weeks without events included. A week is unusual when a Poisson variable with that mean goes as far
    with a probability below ``chance``.
    """

    def judged(batches):
        import math

        import pyarrow as pa

        def tail(n, mean, step):
            """Probability of ``n`` and everything beyond it, away from the mean."""
            if mean == 0:
                return 0.0
            term = total = math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
            while term > total * 1e-17 and (step > 0 or n > 0):
                term *= mean / (n + 1) if step > 0 else n / mean
                n += step
                total += term
            return total

        for b in batches:
            kinds = []
            for n, mean in zip(b.column("n").to_pylist(), b.column("expected").to_pylist()):
                far = n != mean and tail(n, mean, 1 if n > mean else -1) < chance
                kinds.append(("high" if n > mean else "low") if far else None)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(kinds, pa.string())], [*b.schema.names, "kind"])

    latest = latest_records(read_table(spark, base_dir, "located_events")).where("event_time is not null")
    week = F.floor((F.unix_date(F.to_date("event_time")) + 3) / 7)  # weeks from Monday, 29 December 1969 on
    counts = latest.groupBy("municipality", week.cast("int").alias("week")).agg(F.count("*").alias("n"))
    every = counts.groupBy("municipality").agg(F.explode(F.sequence(F.min("week"), F.max("week"))).alias("week"))
    series = every.join(counts, ["municipality", "week"], "left").fillna(0, ["n"]).checkpoint()
    seasons = series.withColumn("season", F.explode(F.array(*(F.pmod(F.col("week") + d, F.lit(52)) for d in range(-2, 3)))))
    others = series.select("municipality", F.pmod("week", F.lit(52)).alias("season"), F.col("week").alias("other"), F.col("n").alias("m"))
    expected = seasons.join(others, ["municipality", "season"]).where("abs(week - other) > 2").groupBy(
        "municipality", "week", "n").agg(F.avg("m").alias("expected"))
    found = expected.mapInArrow(judged, "municipality string, week int, n long, expected double, kind string")
    return found.where("kind is not null").select(
        "municipality", F.date_from_unix_date(F.col("week") * 7 - 3).alias("week_start"), "n", "expected", "kind")
