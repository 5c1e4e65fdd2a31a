"""Semicolon-separated point files, stored one text line per row.

Each file starts with a header naming at least ``X`` and ``Y`` (any case,
padded, possibly behind a byte-order mark, in any order, with extra columns
and an optional ``Vkpv``). Columns bind to data fields by header name, never
by position, so a file with reordered columns cannot swap the coordinates.

The headers (line 1 of each file) are parsed into field positions and joined
back to the data lines on the file name (broadcast when the number of files
is small enough, a shuffle join otherwise); every data line is then
classified as good, skipped or bad with column expressions. Nothing is
collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BOM = "\ufeff"

# Optional sign, digits, optional decimal part after a point or a Finnish comma.
NUMBER = r"^[+-]?[0-9]+([.,][0-9]+)?\z"


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def parse_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, field count and the 1-based positions of X, Y, Vkpv."""
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(_strip_cr(F.col("line")), "^" + BOM, "").alias("header")
    )
    names = F.transform(F.split(F.col("header"), ";", -1), lambda n: F.lower(F.trim(n)))
    head = head.withColumn("_names", names)

    def pos(name: str) -> Column:
        return F.nullif(F.array_position(F.col("_names"), F.lit(name)), F.lit(0)).cast("int")

    return head.select(
        "file_name",
        "header",
        F.size("_names").alias("n_fields"),
        pos("x").alias("x_pos"),
        pos("y").alias("y_pos"),
        pos("vkpv").alias("vkpv_pos"),
    ).withColumn("accepted", F.col("x_pos").isNotNull() & F.col("y_pos").isNotNull())


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every data line of every file with its header facts and a status.

    status is ``good``, ``skipped`` (blank or a repeated header), ``bad`` (too
    few fields or a non-numeric coordinate) or ``rejected`` (its file's header
    lacks X or Y). ``reason`` says why a line is bad. ``headers`` may be the
    already parsed headers (``parse_headers``), so that they are read once.
    """
    headers = parse_headers(lines) if headers is None else headers
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", _strip_cr(F.col("line")).alias("text")
    )
    joined = data.join(headers, "file_name")
    fields = F.split(F.col("text"), ";", -1)
    x_raw = F.trim(F.get(fields, F.col("x_pos") - F.lit(1)))
    y_raw = F.trim(F.get(fields, F.col("y_pos") - F.lit(1)))

    def bad_num(raw: Column) -> Column:
        return (raw != F.lit("")) & ~raw.rlike(NUMBER)

    out = joined.withColumns({"_fields": fields, "_x": x_raw, "_y": y_raw})
    blank = F.trim(F.col("text")) == F.lit("")
    repeated_header = F.regexp_replace(F.col("text"), "^" + BOM, "") == F.col("header")
    short = F.size("_fields") < F.col("n_fields")
    status = (
        F.when(~F.col("accepted"), F.lit("rejected"))
        .when(blank | repeated_header, F.lit("skipped"))
        .when(short, F.lit("bad"))
        .when(bad_num(F.col("_x")) | bad_num(F.col("_y")), F.lit("bad"))
        .otherwise(F.lit("good"))
    )
    reason = (
        F.when(status != F.lit("bad"), F.lit(None).cast("string"))
        .when(short, F.lit("too few fields"))
        .when(bad_num(F.col("_x")), F.lit("X is not a number"))
        .otherwise(F.lit("Y is not a number"))
    )
    return out.withColumns({"status": status, "reason": reason})


def _to_number(raw: Column) -> Column:
    return F.when(raw != F.lit(""), F.regexp_replace(raw, ",", ".").cast("double"))


def _unquote(v: Column) -> Column:
    return F.when((F.length(v) >= 2) & v.startswith('"') & v.endswith('"'),
                  F.substring(v, F.lit(2), F.length(v) - F.lit(2))).otherwise(v)


def typed_columns() -> dict[str, Column]:
    """x, y (doubles, null when empty) and vkpv (one pair of double quotes removed) of a classified line."""
    vk = F.when(F.col("vkpv_pos").isNotNull(), F.get(F.col("_fields"), F.col("vkpv_pos") - F.lit(1)))
    return {"x": _to_number(F.col("_x")), "y": _to_number(F.col("_y")), "vkpv": _unquote(vk)}


def good_points(classified: DataFrame) -> DataFrame:
    """Typed rows of the good lines: file_name, line_no, x, y, vkpv."""
    good = classified.where(F.col("status") == F.lit("good"))
    return good.select("file_name", "line_no", *[c.alias(n) for n, c in typed_columns().items()])


def bad_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: file_name, line_no, line text and reason of every bad line."""
    return classified.where(F.col("status") == F.lit("bad")).select(
        "file_name", "line_no", F.col("text").alias("line"), "reason"
    )


def rejected_files(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Files whose header lacks X or Y, with the header text."""
    headers = parse_headers(lines) if headers is None else headers
    return headers.where(~F.col("accepted")).select("file_name", "header")


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: accepted, positions of X, Y, Vkpv and counts of good, skipped and bad lines.

    Counts are null for a rejected file.
    """
    headers = parse_headers(lines)
    counts = (
        classify_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("status") == "good").alias("good"),
            F.count_if(F.col("status") == "skipped").alias("skipped"),
            F.count_if(F.col("status") == "bad").alias("bad"),
        )
    )
    rep = headers.join(counts, "file_name", "left")
    zero = F.lit(0).cast("long")

    def keep(c: str) -> Column:
        return F.when(F.col("accepted"), F.coalesce(F.col(c), zero))

    return rep.select(
        "file_name",
        "accepted",
        "x_pos",
        "y_pos",
        "vkpv_pos",
        keep("good").alias("good"),
        keep("skipped").alias("skipped"),
        keep("bad").alias("bad"),
    )
