"""Raw delivered text files as a table of lines: file_name, line_no, line.

The point-file and converter-file parsers work on this table, so files on
disk and lines already stored in a table go through the same checks.

Line numbers are found without giving any file to a single task: the text
reader splits large files into blocks, each task numbers the lines of its
blocks in reading order, a small aggregate counts the lines of every block,
and a running sum over each file's blocks gives the number of lines before
a block. Only one row per block is ever gathered, never the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the text files at ``paths`` (files, folders or globs), numbered from 1 per file.

    Lines end at ``\\n`` only; a carriage return before it stays in the line
    for the parsers to remove. Text is read as UTF-8; the reader drops a
    byte-order mark at the start of a file.
    """
    raw = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, list) else [paths])
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "_block").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("file_name").orderBy("_block")
                              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file_name", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = lines.join(blocks, ["file_name", "_block"])
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line")
