"""Comma-separated ``x,y[,label]`` converter input files, stored one text line per row.

A file is accepted when the first two fields of its header, trimmed and
case-folded, are ``x`` and ``y``. Later lines are trimmed and split on
commas: lines with fewer than two fields are skipped, lines whose x or y is
empty or not a decimal number are quarantined, and the rest become typed
rows with an optional trimmed label from the third field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A plain decimal number: optional sign, digits with an optional fraction, or a
# leading-point fraction, and an optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# White space that text may be padded with: controls, the space, and Unicode's blanks.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text and whether it is accepted."""
    head = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    fields = F.split(F.col("header"), ",", -1)
    first = F.lower(strip(F.get(fields, 0)))
    second = F.lower(strip(F.get(fields, 1)))
    ok = F.coalesce((first == F.lit("x")) & (second == F.lit("y")), F.lit(False))
    return head.withColumn("accepted", ok)


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every data line of an accepted file with status ``good``, ``skipped`` or ``bad``.

    ``headers`` may be the already parsed headers (``parse_headers``), so that they are read once.
    """
    headers = (parse_headers(lines) if headers is None else headers).where(F.col("accepted")).select("file_name")
    data = lines.where(F.col("line_no") > 1)
    joined = data.join(headers, "file_name", how="left_semi")
    fields = F.split(strip(F.col("line")), ",", -1)
    out = joined.withColumns({
        "_fields": fields,
        "_x": strip(F.get(fields, 0)),
        "_y": strip(F.get(fields, 1)),
    })

    def not_number(c: Column) -> Column:
        return ~c.rlike(DECIMAL)

    status = (
        F.when(F.size("_fields") < 2, F.lit("skipped"))
        .when(not_number(F.col("_x")) | not_number(F.col("_y")), F.lit("bad"))
        .otherwise(F.lit("good"))
    )
    reason = (
        F.when(status != F.lit("bad"), F.lit(None).cast("string"))
        .when(F.col("_x") == F.lit(""), F.lit("x is empty"))
        .when(not_number(F.col("_x")), F.lit("x is not a number"))
        .when(F.col("_y") == F.lit(""), F.lit("y is empty"))
        .otherwise(F.lit("y is not a number"))
    )
    return out.withColumns({"status": status, "reason": reason})


def typed_columns() -> dict[str, Column]:
    """x, y as doubles and label (trimmed third field, null when absent or empty) of a classified line."""
    label = strip(F.get(F.col("_fields"), 2))
    return {"x": F.col("_x").cast("double"), "y": F.col("_y").cast("double"),
            "label": F.when(label != F.lit(""), label)}


def good_rows(classified: DataFrame) -> DataFrame:
    """file_name, line_no, x, y and label (trimmed third field, null when absent or empty)."""
    return classified.where(F.col("status") == F.lit("good")).select(
        "file_name", "line_no", *[c.alias(n) for n, c in typed_columns().items()])


def bad_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: file_name, line_no, line and reason of lines with unusable coordinates."""
    return classified.where(F.col("status") == F.lit("bad")).select("file_name", "line_no", "line", "reason")


def rejected_files(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Files whose header does not start with x, y."""
    headers = parse_headers(lines) if headers is None else headers
    return headers.where(~F.col("accepted")).select("file_name", "header")
