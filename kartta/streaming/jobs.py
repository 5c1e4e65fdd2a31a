"""Structured Streaming jobs over arriving located events and GPS reports.

Each job reads its table as a file stream, runs until everything available
has been processed (``availableNow``), and returns the job's output table as
a batch DataFrame. Checkpoints and outputs live in the session's shared work
folder, keyed by job and input, so running a job again resumes from its
checkpoint: nothing is lost and nothing is written twice.

Duplicates are dropped against everything that arrived before, however late a
row comes, so no row is lost whatever the order of the files. That state lies on
disk, in the RocksDB state store, unless the session names a store itself: a
batch then costs the same however much arrived before it.
Merges into keyed tables go through
``foreachBatch`` into versioned tables that remember the last merged batch,
so a replayed batch after a restart changes nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartta.functions import tiles as T
from kartta.functions.projection import lonlat_to_grid
from kartta.functions.weekday import cyclic_cos, cyclic_sin, weekday_ordinal
from kartta.operators.assign import with_nearest
from kartta.operators.centres import latest_run, load_centre_set
from kartta.operators.lloyd import Model, assignment_stats
from kartta.operators.points import FEATURES_4D
from kartta.plans.quality import current_state_table, delay_days, merge_current
from kartta.sources.inputs import growing_dir, is_folder
from kartta.sources.tables import SCHEMAS, read_table, table_path
from kartta.sources.versioned import VersionedTable, is_missing


#: Bytes of files that one micro-batch takes in, so a backlog of many small files needs few batches.
BATCH_BYTES = 256 << 20

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Stream of the files of ``table`` under ``base_dir``, at least one and up to ``BATCH_BYTES`` per micro-batch.

    A table stored as a folder (``<table>.parquet/part-*.parquet``) is streamed
    from that folder; otherwise the table's files are the ``<table>*.parquet``
    files directly under ``base_dir``. Either way new deliveries are new files,
    and each micro-batch takes the oldest unseen ones.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", BATCH_BYTES)
    folder = table_path(base_dir, table)
    if is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(base_dir)


def dedup_events(stream: DataFrame) -> DataFrame:
    """Drops re-delivered copies: one row per (record_id, received_at)."""
    return stream.dropDuplicates(["record_id", "received_at"])


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    # A query copies the session's settings when it starts, so the session has these no longer than that.
    unset = [key for key in STATE_STORE if spark.conf.get(key, None) is None]
    try:
        for key in unset:
            spark.conf.set(key, STATE_STORE[key])
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key in unset:
            spark.conf.unset(key)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _append_job(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    _run(spark, df.writeStream.format("parquet").outputMode("append").option("path", f"{root}/out"), f"{root}/checkpoint")
    return spark.read.schema(df.schema).parquet(f"{root}/out")


def stream_event_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The event stream without re-delivered copies; corrections stay as separate rows."""
    root = root or growing_dir(spark, "stream_event_dedup", base_dir, "located_events")
    return _append_job(spark, dedup_events(read_stream(spark, base_dir, "located_events")), root)


def stream_nearest_centre_assign(spark: SparkSession, base_dir: str, run_id: int | None = None,
                                 root: str | None = None) -> DataFrame:
    """Each arriving clean event labelled with the nearest centre of a fixed stored set, appended to a table."""
    sets = read_table(spark, base_dir, "centre_sets")
    rid = latest_run(sets, "library_xy_day") if run_id is None else run_id
    cs = load_centre_set(sets, rid)
    root = root or growing_dir(spark, "stream_nearest_centre_assign", base_dir, "located_events", rid)
    ev = dedup_events(read_stream(spark, base_dir, "located_events"))
    clean = ev.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "record_id", "received_at", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"),
        weekday_ordinal("vkpv").alias("day"),
    )
    feats = clean.withColumns({"sin": cyclic_sin("day"), "cos": cyclic_cos("day")})
    out = with_nearest(feats, list(FEATURES_4D), cs).select("record_id", "received_at", "cluster")
    return _append_job(spark, out, root)


def stream_gps_tiles(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each arriving GPS report tagged with its level-9 tile (null when unusable or off the map)."""
    root = root or growing_dir(spark, "stream_gps_tiles", base_dir, "gps_reports")
    gps = read_stream(spark, base_dir, "gps_reports").select("report_id", "lat", "lon")
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    tagged = lonlat_to_grid(gps).select("report_id", F.when(ok, T.tile_of_point("x", "y", 9)).alias("tile"))
    return _append_job(spark, tagged, root)


def stream_tile_weekday_counts(spark: SparkSession, base_dir: str, level: int = 5,
                               root: str | None = None) -> DataFrame:
    """Running event counts per tile and weekday number, updated after every micro-batch.

    The counts are a streaming aggregation whose state lives in the query's
    checkpoint. In update mode each micro-batch yields the new totals of the
    keys it touched, which replace those keys in a versioned result table.
    """
    root = root or growing_dir(spark, "stream_tile_weekday_counts", base_dir, "located_events", level)
    ev = dedup_events(read_stream(spark, base_dir, "located_events"))
    inside = ev.where(F.col("x").isNotNull() & F.col("y").isNotNull() & T.in_valid_area("x", "y"))
    counts = inside.select(T.tile_of_point("x", "y", level).alias("tile"), weekday_ordinal("vkpv").alias("day")) \
        .groupBy("tile", "day").agg(F.count("*").alias("n"))
    store = VersionedTable(spark, f"{root}/table")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        old = store.read()
        merged = batch if old is None else old.join(batch.select("tile", "day"), ["tile", "day"], "left_anti") \
            .unionByName(batch)
        store.write(merged, batch_id)
        batch.unpersist()

    _run(spark, counts.writeStream.outputMode("update").foreachBatch(merge), f"{root}/checkpoint")
    out = store.read()
    return out if out is not None else spark.createDataFrame([], "tile string, day int, n bigint")


def stream_current_events_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keeps the current-state table (one row per record, latest arrival wins) merged from the stream.

    Each micro-batch adds its rows to the record_id buckets they fall in, and
    stored rows are rewritten only now and then, so disk and time grow with what
    arrives and not with the number of batches times the table.
    """
    root = root or growing_dir(spark, "stream_current_events_upsert", base_dir, "located_events")
    store = current_state_table(spark, f"{root}/table")
    ev = read_stream(spark, base_dir, "located_events")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        store.merge(batch, merge_current, batch_id)
        batch.unpersist()

    _run(spark, ev.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    out = store.read()
    return out if out is not None else spark.createDataFrame([], SCHEMAS["located_events"])


def stream_late_rows_quarantine(spark: SparkSession, base_dir: str, max_delay_days: float = 30.0,
                                root: str | None = None) -> DataFrame:
    """Splits the stream into on-time rows (main table) and rows over 30 days late (quarantine).

    Each micro-batch writes its two parts into folders named by batch id, so a
    replayed batch overwrites its own output instead of adding to it.
    """
    root = root or growing_dir(spark, "stream_late_rows_quarantine", base_dir, "located_events", max_delay_days)
    ev = dedup_events(read_stream(spark, base_dir, "located_events"))
    marked = ev.withColumn("delay_days", delay_days("received_at", "event_time"))

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        late = F.col("delay_days").isNotNull() & (F.col("delay_days") > F.lit(max_delay_days))
        batch.where(late).select("record_id", "received_at", "event_time", "delay_days").write.mode(
            "overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        batch.where(~late | F.col("delay_days").isNull()).drop("delay_days").write.mode("overwrite").parquet(
            f"{root}/main/batch={batch_id}")
        batch.unpersist()

    _run(spark, marked.writeStream.foreachBatch(split), f"{root}/checkpoint")
    schema = "record_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, delay_days double"
    try:
        return spark.read.schema(schema + ", batch int").parquet(f"{root}/quarantine").drop("batch")
    except Exception as err:
        if not is_missing(err):
            raise
        return spark.createDataFrame([], schema)


def _hour(time: str) -> Column:
    """Start of the hour of a wall-clock time, without a detour through the session's time zone."""
    return F.to_date(time).cast("timestamp_ntz") + F.hour(time) * F.expr("INTERVAL '1' HOUR")


#: What earlier batches leave for the lateness rule: the last arrival time, the greatest event_time of rows that
#: arrived before it, and that of all rows.
SEEN_SCHEMA = "received_at timestamp_ntz, before timestamp_ntz, max_event_time timestamp_ntz"


def _with_previous_max(batch: DataFrame, seen) -> DataFrame:
    """The batch with ``prev_max``: the greatest event_time among rows that arrived strictly earlier.

    A prefix maximum over arrival time, computed in two levels so no task
    holds the whole batch: a running maximum over hours (one row per hour of
    arrivals), then within each hour over its rows. So the rows are exchanged
    once, by hour, and the few hours are sent to them.
    ``seen`` is the row that earlier batches left (or None). Rows that arrived
    before its last arrival, delivered out of order, are measured by their own
    batch only, so none is dropped for a row that came later.
    """
    rows = batch.withColumn("hour", _hour("received_at"))
    hours = rows.groupBy("hour").agg(F.max("event_time").alias("hm"))
    hours = hours.withColumn(
        "before", F.max("hm").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    ).select("hour", "before")
    within = rows.withColumn("inside", F.expr(
        "max(event_time) OVER (PARTITION BY hour ORDER BY received_at "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"))
    time = lambda value: F.lit(value).cast("timestamp_ntz")
    carried = time(None) if seen is None else F.when(
        F.col("received_at") > time(seen["received_at"]), time(seen["max_event_time"])).when(
        F.col("received_at") == time(seen["received_at"]), time(seen["before"]))
    # Rows without received_at have no hour and so no earlier rows.
    return within.join(F.broadcast(hours), "hour", "left").withColumn(
        "prev_max", F.when(F.col("hour").isNotNull(), F.greatest("before", "inside", carried))).drop("hour", "before", "inside")


def _seen_after(batch: DataFrame, seen) -> tuple | None:
    """``seen`` after ``batch``; rows without event_time are left out."""
    last = batch.agg(F.max("received_at")).first()[0]
    known = None if seen is None else seen["received_at"]
    if last is None:
        return None if seen is None else tuple(seen)
    newest = last if known is None else max(last, known)
    before, top = batch.agg(F.max(F.when(F.col("received_at") < F.lit(newest).cast("timestamp_ntz"), F.col("event_time"))),
                            F.max("event_time")).first()
    old = [] if seen is None else [seen["before"], *([seen["max_event_time"]] if newest > known else [])]
    greatest = lambda *times: max((t for t in times if t is not None), default=None)
    return newest, greatest(before, *old), greatest(top, None if seen is None else seen["max_event_time"])


def stream_hourly_tile_counts(spark: SparkSession, base_dir: str, level: int = 5,
                              lateness: str = "2 days", root: str | None = None) -> DataFrame:
    """Event-time hourly counts per tile, dropping rows that arrive behind a two-day watermark.

    A row is late when its event_time is more than ``lateness`` before the
    greatest event_time of all rows that arrived strictly before it. Once the
    watermark (greatest event_time so far minus ``lateness``) passes a
    window's end, no kept row can fall in it any more: the window is closed
    and written, once, to the ``emitted`` table in a folder named by the batch
    that closed it. Only open windows stay in the live table that each
    micro-batch rewrites, so the work per batch does not grow with the
    stream's history.

    Each batch first writes its closed windows and the new watermark state,
    and commits the open windows last. A batch replayed after a crash starts
    from the state of the batch before it (never from its own half-finished
    state) and overwrites its own emitted folder, so the result is the same
    as without the crash. The result is every window so far, closed or open.
    """
    root = root or growing_dir(spark, "stream_hourly_tile_counts", base_dir, "located_events", level, lateness)
    store = VersionedTable(spark, f"{root}/table")
    state = VersionedTable(spark, f"{root}/watermark")
    # A batch function hides which columns it needs, so the others are dropped before rows are exchanged and kept.
    ev = dedup_events(read_stream(spark, base_dir, "located_events").select("record_id", "received_at", "event_time", "x", "y"))
    delay = F.expr(f"INTERVAL {lateness}")
    columns = ["window_start", "tile", "n"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        old_state = state.read_before(batch_id)
        seen = None if old_state is None else old_state.first()
        rows = batch.where(F.col("event_time").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = _with_previous_max(rows, seen).where(
                F.col("prev_max").isNull() | (F.col("event_time") >= F.col("prev_max") - delay)
            )
            inside = kept.where(F.col("x").isNotNull() & F.col("y").isNotNull() & T.in_valid_area("x", "y"))
            add = inside.groupBy(_hour("event_time").alias("window_start"),
                                 T.tile_of_point("x", "y", level).alias("tile")).agg(F.count("*").alias("n"))
            now_seen = _seen_after(rows, seen)
            top = None if now_seen is None else now_seen[2]
            old = store.read()
            merged = add if old is None else old.select(*columns).unionByName(add).groupBy(
                "window_start", "tile").agg(F.sum("n").alias("n"))
            watermark = F.lit(top).cast("timestamp_ntz") - delay if top is not None else F.lit(None)
            closed = F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= watermark, F.lit(False))
            merged = merged.withColumn("_closed", closed).persist(StorageLevel.MEMORY_AND_DISK)
            merged.where("_closed").select(*columns).write.mode("overwrite").parquet(
                f"{root}/emitted/batch={batch_id}")
            state.write(spark.createDataFrame([now_seen or (None, None, None)], SEEN_SCHEMA), batch_id)
            store.write(merged.where(~F.col("_closed")).select(*columns), batch_id)
            merged.unpersist()
        finally:
            rows.unpersist()

    _run(spark, ev.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    schema = "window_start timestamp_ntz, tile string, n bigint"
    open_windows = store.read()
    parts = [] if open_windows is None else [open_windows.select(*columns)]
    try:
        parts.append(spark.read.schema(schema + ", batch bigint").parquet(f"{root}/emitted").select(*columns))
    except Exception as err:
        if not is_missing(err):
            raise
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_kmeans_update(spark: SparkSession, base_dir: str, run_id: int | None = None,
                         decay: float = 0.5, root: str | None = None) -> DataFrame:
    """Streaming k-means: stored centres move towards the cluster means of each arriving file.

    Starts from a stored 30-centre Lloyd run with weekdays. The files of a
    micro-batch are taken in turn, oldest first. A file's points are assigned
    in one distributed pass (only per-centre sums come back); each centre then
    becomes (c·w·decay + Σ) / (w·decay + m), where w is its accumulated weight
    and m its members in the file, so older files fade, however many of them a
    micro-batch holds. Centres without members keep their place and fade weight.
    Returns cluster, x, y, sin, cos and weight after the last file.
    """
    sets = read_table(spark, base_dir, "centre_sets")
    rid = latest_run(sets, "lloyd_xy_day") if run_id is None else run_id
    start = load_centre_set(sets, rid)
    root = root or growing_dir(spark, "stream_kmeans_update", base_dir, "located_events", rid, decay)
    store = VersionedTable(spark, f"{root}/centres")
    schema = "cluster int, x double, y double, sin double, cos double, weight double"
    if store.read() is None:
        rows = [(int(c), *map(float, v), 0.0) for c, v in zip(start.clusters, start.centres)]
        store.write(spark.createDataFrame(rows, schema), -1)
    ev = dedup_events(read_stream(spark, base_dir, "located_events").select(
        "*", F.col("_metadata.file_modification_time").alias("modified"), F.col("_metadata.file_path").alias("file")))
    points = ev.select(
        "modified", "file", F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"),
        weekday_ordinal("vkpv").alias("day"),
    ).withColumns({"sin": cyclic_sin("day"), "cos": cyclic_cos("day")})

    def update(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        cur = sorted(store.read().collect(), key=lambda r: r["cluster"])
        clusters = np.array([r["cluster"] for r in cur], dtype=np.int64)
        centres = np.array([[r["x"], r["y"], r["sin"], r["cos"]] for r in cur], dtype=np.float64)
        weights = np.array([r["weight"] for r in cur], dtype=np.float64)
        index = {int(c): i for i, c in enumerate(clusters)}
        # Sorted by file, so a pass skips the stored blocks of other files.
        rows = batch.repartition(spark.sparkContext.defaultParallelism).sortWithinPartitions("file").persist(
            StorageLevel.MEMORY_AND_DISK)
        for _, file in sorted(map(tuple, rows.select("modified", "file").distinct().collect())):
            clean = rows.where((F.col("file") == file) & F.col("x").isNotNull() & F.col("y").isNotNull())
            stats = assignment_stats(clean, [Model(0, clusters, centres)], list(FEATURES_4D)).get(0, [])
            new_w = weights * decay
            new_c = centres * new_w[:, None]
            for c, n, sums, _ in stats:
                i = index[c]
                new_c[i] += np.array([float(s) for s in sums])
                new_w[i] += n
            centres = np.where(new_w[:, None] > 0, new_c / np.where(new_w > 0, new_w, 1.0)[:, None], centres)
            weights = new_w
        rows.unpersist()
        moved = [(int(c), *map(float, v), float(w)) for c, v, w in zip(clusters, centres, weights)]
        store.write(spark.createDataFrame(moved, schema), batch_id)

    _run(spark, points.writeStream.foreachBatch(update), f"{root}/checkpoint")
    return store.read()
