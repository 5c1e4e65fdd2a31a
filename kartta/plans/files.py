"""Jobs over raw delivered files: typed point tables and the WGS84 label export.

Each job takes the files either as a stored table of lines (``file_name``,
``line_no``, ``line``) or, in its ``scan_``/``export_`` form, straight from
text files on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.functions.projection import grid_to_lonlat, lonlat_label
from kartta.session import job_dir
from kartta.sources import point_files, xy_files
from kartta.sources.sinks import write_csv
from kartta.sources.tables import read_table
from kartta.sources.text_files import read_lines


def _quarantine(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> str:
    """``out_dir``, or a folder of this run's own, so a later run leaves this one's result readable."""
    return out_dir or f"{job_dir(spark, job, base_dir)}/{uuid.uuid4().hex}"


def point_file_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed point rows (file_name, line_no, x, y, vkpv) from the semicolon-separated point files.

    Writes the typed table, the quarantined bad lines (with reasons) and the
    rejected files under ``out_dir`` (by default the shared work area).
    """
    lines = read_table(spark, base_dir, "point_csv_lines")
    return _scan_points(spark, lines, _quarantine(spark, "point_file_scan", base_dir, out_dir))


def scan_point_files(spark: SparkSession, paths: str | list[str], out_dir: str | None = None) -> DataFrame:
    """``point_file_scan`` over raw ``;``-separated files on disk (files, folders or globs)."""
    key = paths if isinstance(paths, str) else "|".join(paths)
    return _scan_points(spark, read_lines(spark, paths), _quarantine(spark, "scan_point_files", key, out_dir))


def _scan_points(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parses the files' headers once, then classifies every line in one pass.

    The headers (one row per file) are stored first and joined back from the
    stored copy. All data lines are written once, partitioned by status, and
    the typed point table and the quarantine of bad lines are cut from that
    table, so the raw lines are read twice in all, whatever is written.
    """
    point_files.parse_headers(lines).write.mode("overwrite").parquet(f"{root}/headers")
    headers = spark.read.parquet(f"{root}/headers")
    point_files.rejected_files(lines, headers).write.mode("overwrite").parquet(f"{root}/rejected_files")
    classified = point_files.classify_lines(lines, headers)
    good = F.col("status") == F.lit("good")
    staged = classified.select(
        "file_name", "line_no", "status", "reason",
        F.when(F.col("status") == F.lit("bad"), F.col("text")).alias("line"),
        *[F.when(good, c).alias(n) for n, c in point_files.typed_columns().items()],
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(f"{root}/lines")
    by_status = spark.read.schema(staged.schema).parquet(f"{root}/lines")
    by_status.where(F.col("status") == "bad").select("file_name", "line_no", "line", "reason").write.mode(
        "overwrite").parquet(f"{root}/bad_lines")
    return by_status.where(good).select("file_name", "line_no", "x", "y", "vkpv")


def point_file_header_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point file: header accepted, positions of X, Y, Vkpv and good, skipped and bad line counts."""
    return point_files.header_report(read_table(spark, base_dir, "point_csv_lines"))


def xy_file_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows (file_name, line_no, x, y, label) from the x,y[,label] converter files.

    Rejected files and quarantined lines are written under ``out_dir``.
    """
    lines = read_table(spark, base_dir, "xy_csv_lines")
    return _stage_xy(spark, lines, _quarantine(spark, "xy_file_scan", base_dir, out_dir))


def _stage_xy(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parses the headers once and classifies every line in one pass; returns the typed good rows.

    Headers, rejected files, all data lines partitioned by status, and the
    quarantine of bad lines are written under ``root``; the raw lines are
    read twice in all.
    """
    xy_files.parse_headers(lines).write.mode("overwrite").parquet(f"{root}/headers")
    headers = spark.read.parquet(f"{root}/headers")
    xy_files.rejected_files(lines, headers).write.mode("overwrite").parquet(f"{root}/rejected_files")
    classified = xy_files.classify_lines(lines, headers)
    good = F.col("status") == F.lit("good")
    staged = classified.select(
        "file_name", "line_no", "status", "reason",
        F.when(F.col("status") == F.lit("bad"), F.col("line")).alias("line"),
        *[F.when(good, c).alias(n) for n, c in xy_files.typed_columns().items()],
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(f"{root}/lines")
    by_status = spark.read.schema(staged.schema).parquet(f"{root}/lines")
    by_status.where(F.col("status") == "bad").select("file_name", "line_no", "line", "reason").write.mode(
        "overwrite").parquet(f"{root}/bad_lines")
    return by_status.where(good).select("file_name", "line_no", "x", "y", "label")


def lonlat_label_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The converter files as WGS84 points with labels: file_name, line_no, longitude, latitude, label.

    Also writes the LONGITUDE,LATITUDE,LABEL CSV, the quarantined lines and the
    rejected files under ``out_dir``.
    """
    lines = read_table(spark, base_dir, "xy_csv_lines")
    return _export_lonlat(spark, lines, _quarantine(spark, "lonlat_label_export", base_dir, out_dir))


def export_xy_files(spark: SparkSession, paths: str | list[str], out_dir: str | None = None) -> DataFrame:
    """``lonlat_label_export`` over raw ``x,y[,label]`` files on disk (files, folders or globs)."""
    key = paths if isinstance(paths, str) else "|".join(paths)
    return _export_lonlat(spark, read_lines(spark, paths), _quarantine(spark, "export_xy_files", key, out_dir))


def _export_lonlat(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    ll = grid_to_lonlat(_stage_xy(spark, lines, root))
    out = ll.select("file_name", "line_no", "longitude", "latitude",
                    F.coalesce(F.col("label"), lonlat_label("longitude", "latitude")).alias("label"))
    write_csv(out.select("longitude", "latitude", "label"), f"{root}/export", ["LONGITUDE", "LATITUDE", "LABEL"])
    return out


# Reference SQL (DuckDB, over views named after the tables) stating what a job returns.

XY_FILE_SCAN_SQL = """
WITH accepted AS (
  SELECT file_name FROM xy_csv_lines
  WHERE line_no = 1 AND lower(trim(split_part(line, ',', 1), ' ' || chr(9) || chr(13))) = 'x' AND lower(trim(split_part(line, ',', 2), ' ' || chr(9) || chr(13))) = 'y'),
fields AS (
  SELECT l.file_name, l.line_no, string_split(trim(l.line, ' ' || chr(9) || chr(13)), ',') AS f
  FROM xy_csv_lines l JOIN accepted USING (file_name) WHERE l.line_no > 1)
SELECT file_name, line_no, CAST(trim(f[1], ' ' || chr(9) || chr(13)) AS DOUBLE) AS x, CAST(trim(f[2], ' ' || chr(9) || chr(13)) AS DOUBLE) AS y,
       nullif(trim(f[3], ' ' || chr(9) || chr(13)), '') AS label
FROM fields
WHERE len(f) >= 2
  AND regexp_full_match(trim(f[1], ' ' || chr(9) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(13)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""
