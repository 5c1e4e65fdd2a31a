"""Cleans a text corpus in five stages, each a step of its own over all that the one before kept.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps. Its result is written as Parquet
and read again, so a lost executor never sends a later stage back to an earlier one.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.llm import decontaminate, language_id, line_dedup, mixing, simhash_dedup
from kartta.llm.common import read, stage

USED = ("doc_id", "text", "lang", "n_chars")  # columns that stages read or change
ADDED = ("n_tokens", "posterior", "rate")  # columns that the last stage adds
TOXIC = 0.5  # from this probability on, a document goes: it is toxic rather than not


def leaves_other_columns(step):
    """Runs a stage with all columns it does not use under names of their own, so that none clashes with its work."""

    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        own = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in USED}
        return step(spark, docs.withColumnsRenamed(own), base_dir).withColumnsRenamed({v: k for k, v in own.items()})

    return run_step


@leaves_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without any letter. Others get their language where it is unknown and one could be learnt."""
    model = language_id.train(language_id.training_rows(docs))
    found = language_id.identify(docs, model)
    lettered = found.where((F.col("lang_pred") != language_id.UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    named = F.when(F.col("lang_pred") != language_id.UNKNOWN, F.col("lang_pred"))
    return lettered.withColumn("lang", F.coalesce("lang", named)).select(*docs.columns)


@leaves_other_columns
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all texts but one."""
    return line_dedup.drop_repeated_lines(docs)


@leaves_other_columns
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


@leaves_other_columns
def remove_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    found = decontaminate.find_contamination(docs, read(spark, base_dir, "benchmark"))
    return found.where("not contaminated").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops toxic documents and gives the others n_tokens, posterior and the rate at which to use them.

    Columns of these names, such as those of an earlier run, are replaced.
    """
    return _mix(spark, docs.drop(*ADDED), base_dir)


@leaves_other_columns
def _mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    mixed = mixing.mix(docs, read(spark, base_dir, "labels"))
    toxic = F.get("posterior", F.lit(mixing.DOMAINS.index("toxic")))
    return mixed.where(toxic < TOXIC).select(*docs.columns, *ADDED)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("mixing to target weights", mix_domains),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
