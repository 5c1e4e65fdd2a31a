"""Map jobs: reprojection, map-tile binning and tile-level event counts.

Counting jobs first reduce the points to one row per 3 km cell (a map-side
partial aggregation, so at most the number of cells is shuffled however large
the table is) and derive coarser tiles from those cell counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartta.functions import tiles as T
from kartta.functions.projection import grid_to_lonlat as to_lonlat
from kartta.functions.projection import lonlat_label
from kartta.functions.projection import lonlat_to_grid as to_grid
from kartta.functions.weekday import weekday_ordinal
from kartta.operators.nearest import nearest_points
from kartta.operators.points import points_both_coordinates
from kartta.plans.sql_text import day_sql, full_tile_sql, in_area_sql, level_name_sql
from kartta.session import job_dir
from kartta.sources.tables import read_table


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return points_both_coordinates(read_table(spark, base_dir, "located_events"))


def _usable_gps(spark: SparkSession, base_dir: str) -> DataFrame:
    gps = read_table(spark, base_dir, "gps_reports")
    return gps.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))


def grid_to_lonlat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean point in WGS84: record_id, received_at, longitude, latitude."""
    pts = _clean(spark, base_dir).select("record_id", "received_at", "x", "y")
    return to_lonlat(pts).select("record_id", "received_at", "longitude", "latitude")


def lonlat_to_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every GPS report with a position, on the grid: report_id, x, y."""
    return to_grid(_usable_gps(spark, base_dir).select("report_id", "lat", "lon")).select("report_id", "x", "y")


def projection_round_trip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects every clean in-area point to WGS84 and back; counts points off by more than 1 mm."""
    pts = _clean(spark, base_dir).where(T.in_valid_area("x", "y")).select("x", "y")
    ll = to_lonlat(pts, lon="_lon", lat="_lat")
    back = to_grid(ll, lon="_lon", lat="_lat", x="_x2", y="_y2")
    err = F.greatest(F.abs(F.col("_x2") - F.col("x")), F.abs(F.col("_y2") - F.col("y")))
    return back.agg(
        F.count("*").alias("n_points"),
        F.count_if(err > F.lit(0.001)).alias("n_over_1mm"),
        F.coalesce(F.max(err), F.lit(0.0)).alias("max_error_m"),
    )


def tile_assign_grid(spark: SparkSession, base_dir: str, level: int = 9) -> DataFrame:
    """Every clean point's tile at ``level`` (null outside the named area)."""
    pts = _clean(spark, base_dir)
    return pts.select("record_id", "received_at", T.tile_of_point("x", "y", level).alias("tile"))


def tile_assign_lonlat(spark: SparkSession, base_dir: str, level: int = 9) -> DataFrame:
    """Every GPS report's tile at ``level`` after projecting it to the grid; null when unusable."""
    gps = read_table(spark, base_dir, "gps_reports").select("report_id", "lat", "lon")
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    grid = to_grid(gps)
    return grid.select("report_id", F.when(ok, T.tile_of_point("x", "y", level)).alias("tile"))


def tile_cover_first_seen(spark: SparkSession, base_dir: str, level: int = 9) -> DataFrame:
    """Distinct tiles at ``level`` touched by clean points, with the earliest point of each and the count.

    Points are first reduced to one row per tile and arrival time, so both steps aggregate by hash.
    """
    pts = _clean(spark, base_dir).withColumn("tile", T.tile_of_point("x", "y", level)).where(F.col("tile").isNotNull())
    times = pts.groupBy("tile", "received_at").agg(F.min("record_id").alias("record_id"), F.count("*").alias("n"))
    return times.groupBy("tile").agg(
        F.min_by("record_id", "received_at").alias("first_record_id"), F.min("received_at").alias("first_received_at"),
        F.sum("n").alias("n"))


def tile_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tile request with the name's level (-1 when invalid), width and height in metres."""
    req = read_table(spark, base_dir, "tile_requests").select("request_id", "tile")
    lv = T.name_level("tile")
    return req.select("request_id", "tile", lv.alias("level"),
                      T.level_width(lv).alias("width"), T.level_height(lv).alias("height"))


def tile_anchor_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tile request placed on the map at its requested corner, edge midpoint or centre."""
    req = read_table(spark, base_dir, "tile_requests").select("request_id", "tile", "anchor")
    x, y = T.tile_anchor("tile", "anchor")
    return req.select("request_id", "tile", "anchor", x.alias("x"), y.alias("y"))


def tile_ancestors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid requested tile expanded to its enclosing tile at every level up to its own."""
    req = read_table(spark, base_dir, "tile_requests").select("request_id", "tile").where(T.is_valid_name("tile"))
    e, n = T.sw_cell("tile")
    full = T.full_name_from_cells(e, n)
    out = req.select("request_id", "tile", full.alias("_full"),
                     F.explode(F.sequence(F.lit(0), T.name_level("tile"))).alias("level"))
    return out.select("request_id", "tile", "level", T.name_at_level("_full", F.col("level")).alias("ancestor"))


def centres_tile_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored centre's tile at all ten levels (null outside the named area)."""
    sets = read_table(spark, base_dir, "centre_sets").select("run_id", "cluster", "x", "y")
    full = T.full_tile_name("x", "y")
    out = sets.select("run_id", "cluster", full.alias("_full"), F.explode(F.sequence(F.lit(0), F.lit(9))).alias("level"))
    return out.select("run_id", "cluster", "level", T.name_at_level("_full", F.col("level")).alias("tile"))


def centre_report_lonlat(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored centre with its WGS84 position and a label (its day, else its position).

    Also writes one LONGITUDE,LATITUDE,LABEL file per run.
    """
    sets = read_table(spark, base_dir, "centre_sets").select("run_id", "cluster", "x", "y", "day")
    ll = to_lonlat(sets)
    label = F.coalesce(F.col("day").cast("string"), lonlat_label("longitude", "latitude"))
    report = ll.select("run_id", "cluster", "x", "y", "day", "longitude", "latitude", label.alias("label"))
    path = out_dir or job_dir(spark, "centre_report_lonlat", base_dir) + "/report"
    (report.select(F.col("run_id"), F.col("longitude").alias("LONGITUDE"), F.col("latitude").alias("LATITUDE"),
                   F.col("label").alias("LABEL"))
     .repartition("run_id").write.mode("overwrite").partitionBy("run_id").option("header", True).csv(path))
    return report


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean in-area points reduced to counts per 3 km cell."""
    pts = _clean(spark, base_dir).where(T.in_valid_area("x", "y"))
    return pts.select(T.full_tile_name("x", "y").alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))


def _tile_day_counts(spark: SparkSession, base_dir: str, level: int) -> DataFrame:
    """Clean in-area points counted per level-``level`` tile and weekday number, in one aggregation."""
    pts = _clean(spark, base_dir).where(T.in_valid_area("x", "y"))
    keyed = pts.select(T.tile_of_point("x", "y", level).alias("tile"), weekday_ordinal("vkpv").alias("day"))
    return keyed.groupBy("tile", "day").agg(F.count("*").alias("n"))


def tile_weekday_counts(spark: SparkSession, base_dir: str, level: int = 5) -> DataFrame:
    """Events per level-``level`` tile and weekday number."""
    return _tile_day_counts(spark, base_dir, level)


def hotspot_tiles_top(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` level-9 tiles with the most events (ties by name): rank, tile, n."""
    cells = _cells(spark, base_dir).select(F.col("cell").alias("tile"), "n")
    order = [F.col("n").desc(), F.col("tile").asc()]
    best = cells.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tile", "n")


def tile_rollup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts for every tile at every level 0..9."""
    cells = _cells(spark, base_dir)
    per_level = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("level"))
    named = per_level.select("level", T.name_at_level("cell", F.col("level")).alias("tile"), "n")
    return named.groupBy("level", "tile").agg(F.sum("n").alias("n"))


def weekday_hotspot_tiles(spark: SparkSession, base_dir: str, level: int = 7, top: int = 5) -> DataFrame:
    """For every weekday number, the ``top`` tiles at ``level`` with the most events."""
    counts = _tile_day_counts(spark, base_dir, level)
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("tile").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int"), "tile", "n")


def cell_density_lonlat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat map: events per 3 km cell with the cell centre in WGS84 degrees."""
    cells = _cells(spark, base_dir).withColumnRenamed("cell", "tile")
    sx, sy = T.tile_sw_corner("tile")
    centred = cells.select("tile", "n", (sx + F.lit(1500.0)).alias("_cx"), (sy + F.lit(1500.0)).alias("_cy"))
    return to_lonlat(centred, x="_cx", y="_cy").select("tile", "n", "longitude", "latitude")


def distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct grid positions with the number of events and of distinct records at each."""
    ev = read_table(spark, base_dir, "located_events").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return ev.groupBy("x", "y").agg(F.count("*").alias("n"), F.count_distinct("record_id").alias("records"))


def hotspot_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot areas of any shape: groups of adjoining busy 3 km cells, with their size, events and mean position.

    A cell is busy when it holds more events than the mean over all cells with
    events. Cells that share an edge or a corner belong together. An area is
    named after its first tile. Only the busy cells' grid indices reach the
    driver to be grouped; the map has 133,120 cells, however many events there are.
    """
    pts = _clean(spark, base_dir).where(T.in_valid_area("x", "y"))
    cells = pts.groupBy(T.cell_east("x").alias("east"), T.cell_north("y").alias("north")).agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("long")).alias("x"), F.sum(F.col("y").cast("long")).alias("y"))
    events, tiles = cells.agg(F.sum("n"), F.count("*")).first()
    busy = cells.where(F.col("n") * F.lit(tiles) > F.lit(events or 0))
    left, grouped = {(r.east, r.north) for r in busy.select("east", "north").collect()}, []
    while left:
        first = left.pop()
        reached = [first]
        while reached:
            e, n = reached.pop()
            grouped.append((e, n, *first))
            near = left & {(e + i, n + j) for i in (-1, 0, 1) for j in (-1, 0, 1)}
            left -= near
            reached.extend(near)
    groups = spark.createDataFrame(grouped, "east long, north long, group_east long, group_north long")
    return busy.join(groups, ["east", "north"]).groupBy("group_east", "group_north").agg(
        F.min(T.full_name_from_cells("east", "north")).alias("area"), F.count("*").alias("tiles"), F.sum("n").alias("n"),
        (F.sum("x") / F.sum("n")).alias("x"), (F.sum("y") / F.sum("n")).alias("y")).drop("group_east", "group_north")


def device_map_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The map sheets each GPS device has touched at every level, numbered in the order it first reached them.

    Reports are reduced to one row per device and 3 km cell before sheets of
    coarser levels are named and ordered, so a device that sends most reports
    still has no more rows than the map has cells.
    """
    gps = read_table(spark, base_dir, "gps_reports").where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    placed = to_grid(gps.select("device", "report_id", "reported_at", "lat", "lon")).withColumn(
        "cell", T.full_tile_name("x", "y")).where(F.col("cell").isNotNull())
    times = placed.groupBy("device", "cell", "reported_at").agg(F.min("report_id").alias("report_id"), F.count("*").alias("n"))
    cells = times.groupBy("device", "cell").agg(
        F.min_by("report_id", "reported_at").alias("report_id"), F.min("reported_at").alias("reported_at"), F.sum("n").alias("n"))
    named = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(9))))
    sheets = named.groupBy("device", "level", T.name_at_level("cell", F.col("level")).alias("tile")).agg(
        F.min(F.struct("reported_at", "report_id")).alias("first"), F.sum("n").alias("n"))
    order = Window.partitionBy("device", "level").orderBy("first")
    return sheets.select("device", "level", "tile", F.row_number().over(order).alias("seq"), "n")


def gps_nearest_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event nearest to every GPS report inside the tile area, however far, and its distance in metres.

    Corrections and misplaced events count as they stand; of events on one spot the lowest record_id is named.
    """
    gps = read_table(spark, base_dir, "gps_reports").where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    reports = to_grid(gps.select(F.col("report_id").alias("query_id"), "lat", "lon")).where(T.in_valid_area("x", "y"))
    events = _clean(spark, base_dir).select(F.col("record_id").alias("id"), "x", "y")
    return nearest_points(reports.select("query_id", "x", "y"), events).select(
        F.col("query_id").alias("report_id"), F.col("id").alias("record_id"), "distance")


def approx_distinct_tiles(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct level-9 tiles per weekday number (HyperLogLog++)."""
    pts = _clean(spark, base_dir).where(T.in_valid_area("x", "y"))
    tiles = pts.select(weekday_ordinal("vkpv").alias("day"), T.full_tile_name("x", "y").alias("tile"))
    return tiles.groupBy("day").agg(F.approx_count_distinct("tile", rsd).alias("tiles"))


def approx_coordinate_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of easting and northing per municipality.

    Each value is a stored value whose rank is within n/``accuracy`` of the
    exact quantile rank (0.1 % of n by default). The per-municipality sketches
    are merged map-side, so a municipality holding a large share of the rows
    costs no more than any other, and each sketch stays at about ``accuracy``
    entries however many rows it summarises.
    """
    ev = read_table(spark, base_dir, "located_events").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    qs = [0.1, 0.5, 0.9]
    agg = ev.groupBy("municipality").agg(
        F.count("*").alias("n"),
        F.percentile_approx(F.col("x").cast("double"), qs, accuracy).alias("_xq"),
        F.percentile_approx(F.col("y").cast("double"), qs, accuracy).alias("_yq"),
    )
    return agg.select(
        "municipality", "n",
        *[F.col("_xq")[i].alias(f"x_p{int(q * 100)}") for i, q in enumerate(qs)],
        *[F.col("_yq")[i].alias(f"y_p{int(q * 100)}") for i, q in enumerate(qs)],
    )


def heavy_hitter_tiles(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Level-9 tiles holding at least ``share`` of the clean in-area points.

    Cell counts come from a map-side partial aggregation, which is exact and
    at most one row per 3 km cell, so the reported counts are exact too.
    """
    cells = _cells(spark, base_dir)
    total = cells.agg(F.sum("n")).first()[0] or 0
    return cells.where(F.col("n") >= F.lit(share * total)).select(F.col("cell").alias("tile"), "n")


# Reference SQL (DuckDB, over views named after the tables) stating what each job returns.

_FULL = full_tile_sql("x", "y")

TILE_ASSIGN_GRID_SQL = f"""
SELECT record_id, received_at, {_FULL} AS tile FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL
"""

TILE_COVER_FIRST_SEEN_SQL = f"""
WITH t AS (SELECT record_id, received_at, {_FULL} AS tile FROM located_events
           WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT tile, arg_min(record_id, (received_at, record_id)) AS first_record_id,
       min(received_at) AS first_received_at, count(*) AS n
FROM t WHERE tile IS NOT NULL GROUP BY tile
"""

TILE_DESCRIBE_SQL = """
WITH v AS (SELECT request_id, tile,
                  coalesce(regexp_full_match(tile, '[K-NP-X][2-6]([1-4]{0,3}[LR]?|[1-4]{3}[A-H][1-4]?)'), false) AS ok,
                  length(tile) >= 3 AND right(tile, 1) IN ('L', 'R') AS half
           FROM tile_requests),
l AS (SELECT request_id, tile, CASE WHEN ok THEN
        [0, 2, 4, 6, 8, 9][length(tile) - CASE WHEN half THEN 1 ELSE 0 END - 1] + CASE WHEN half THEN 1 ELSE 0 END
        ELSE -1 END AS level FROM v)
SELECT request_id, tile, CAST(level AS INTEGER) AS level,
       CASE WHEN level >= 0 THEN [192000, 96000, 96000, 48000, 48000, 24000, 24000, 12000, 6000, 3000][level + 1] END
         AS width,
       CASE WHEN level >= 0 THEN [96000, 96000, 48000, 48000, 24000, 24000, 12000, 12000, 6000, 3000][level + 1] END
         AS height
FROM l
"""

_CELLS = f"""cells AS (SELECT {_FULL} AS cell, {day_sql()} AS day FROM located_events
           WHERE x IS NOT NULL AND y IS NOT NULL AND {in_area_sql()})"""

TILE_WEEKDAY_COUNTS_SQL = f"""
WITH {_CELLS}
SELECT {level_name_sql('cell', 5)} AS tile, CAST(day AS INTEGER) AS day, count(*) AS n FROM cells GROUP BY ALL
"""

HOTSPOT_TILES_TOP_SQL = f"""
WITH {_CELLS}, c AS (SELECT cell AS tile, count(*) AS n FROM cells GROUP BY cell)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tile) AS INTEGER) AS rank, tile, n
FROM c ORDER BY n DESC, tile LIMIT 20
"""

TILE_ROLLUP_COUNTS_SQL = f"""
WITH {_CELLS}
""" + "\nUNION ALL\n".join(
    f"SELECT CAST({lv} AS INTEGER) AS level, {level_name_sql('cell', lv)} AS tile, count(*) AS n FROM cells GROUP BY 2"
    for lv in range(10)
)

WEEKDAY_HOTSPOT_TILES_SQL = f"""
WITH {_CELLS}, c AS (SELECT CAST(day AS INTEGER) AS day, {level_name_sql('cell', 7)} AS tile, count(*) AS n
                     FROM cells GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, tile, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, tile) AS rank FROM c) WHERE rank <= 5
"""

CENTRES_TILE_PATH_SQL = f"""
WITH f AS (SELECT run_id, cluster, {_FULL} AS cell FROM centre_sets)
""" + "\nUNION ALL\n".join(
    f"SELECT run_id, cluster, CAST({lv} AS INTEGER) AS level, {level_name_sql('cell', lv)} AS tile FROM f"
    for lv in range(10)
)

DISTINCT_LOCATIONS_SQL = """
SELECT x, y, count(*) AS n, count(DISTINCT record_id) AS records
FROM located_events WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y
"""
