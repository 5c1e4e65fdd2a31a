"""Removes lines that many documents share, all built from DataFrame functions.

Lines are hashed, range-partitioned by hash and document, and sorted within partitions by hash, document and
position, so each document's first occurrence of a line streams by once and a line that sits in a third of all
documents is split over many partitions. What comes back per document is not text but a compressed keep
bitmap: the runs of kept lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.llm.common import read, stage

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Positions of the lines that each document loses: doc_id, text_hash, dropped (ascending).

    A line counts by its text without blanks at both ends, A-Z lower-cased. Lines of at least ``min_chars``
    code points that at least ``min_docs`` documents hold are lost everywhere but in the largest doc_id.
    Rows without a doc_id neither count nor lose lines; rows that share a doc_id are one document.
    """
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    lines = (
        docs.where("doc_id is not null")
        .select("doc_id", _text_hash("text").alias("text_hash"), F.posexplode(_lines("text")).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", key.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc_id", "text_hash", "pos")
    )
    order = ("h1", "h2", "doc_id")
    lines = stage(lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_hash", "pos"), "lines")
    held = lines.groupBy(*order).agg(F.count("*").alias("n")).groupBy("h1", "h2").agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs)
    # The third key gives the join its own shuffle, whose large partitions adaptive execution may split.
    mixed = F.col("h1").bitwiseXOR(F.col("h2")).alias("h3")
    return (
        lines.select("*", mixed).join(held.select("h1", "h2", "keeper", mixed), ["h1", "h2", "h3"])
        .where("doc_id <> keeper")
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with n_lines, n_dropped and keep_runs: the runs of kept lines as (start, length).

    Every row comes back. A null or empty text is one empty line. Input columns of these names are replaced.
    """
    lost = repeated_lines(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped"))
    edges = F.coalesce("_dropped", F.array().cast("array<int>"))
    runs = F.filter(
        F.zip_with(F.concat(F.array(F.lit(-1)), edges), F.concat(edges, F.array("n_lines")),
                   lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length"))),
        lambda r: r["length"] > 0)
    return (
        docs.join(lost, (docs.doc_id == F.col("_id")) & (_text_hash("text") == F.col("_hash")), "left")
        .withColumn("n_lines", F.size(_lines("text")))
        .withColumn("n_dropped", F.size(edges))
        .withColumn("keep_runs", runs)
        .drop("_id", "_hash", "_dropped")
    )


def kept_text(text: str = "text", runs: str = "keep_runs") -> Column:
    """The text that a keep bitmap leaves, its lines joined by newlines."""
    pieces = F.transform(F.col(runs), lambda r: F.slice(_lines(text), r["start"] + 1, r["length"]))
    return F.array_join(F.flatten(pieces), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines taken out of text; n_chars, where there is one, follows the new text."""
    marked = keep_bitmaps(docs, min_chars, min_docs)
    text = F.when(F.col("n_dropped") > 0, kept_text()).otherwise(F.col("text"))
    out = marked.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many lines it has and loses, and the SHA-256 of the text it keeps."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return keep_bitmaps(docs).select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(kept_text(), 256).alias("kept_sha256"), "keep_runs")
