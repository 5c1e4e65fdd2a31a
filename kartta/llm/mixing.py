"""Document rates that bring a corpus to target shares of token domains, built from DataFrame functions only.

No document belongs to one domain alone: a classifier fitted on a labelled table gives every document a
probability per domain. Rates (how often a document is used) are then fitted by projected-gradient least
squares: they are nonnegative, and the expected tokens of each domain, sum of rate x tokens x probability,
match the targets as closely as a small pull towards rate 1 allows.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.llm.common import read, stage

DOMAINS = ("good", "junk", "toxic")
TARGETS = {"good": 0.85, "junk": 0.15, "toxic": 0.0}
STEM = 5  # letters of a word that count


def domain(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Number of a labelled document's domain in DOMAINS; null if its labels don't tell."""
    return F.when(F.col(toxic) == 1, 2).when(F.col(quality) == 1, 0).when(F.col(quality) == 0, 1)


def _features(docs: DataFrame) -> DataFrame:
    """Adds n_tokens and, of the whole text, _stems (words by their first letters) and the share of repeated words."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")
    return (
        docs.withColumn("_words", words)
        .withColumn("n_tokens", F.size("_words").cast("long"))
        .withColumn("_repeats", 1.0 - F.size(F.array_distinct("_words")) / F.greatest("n_tokens", F.lit(1)))
        .withColumn("_stems", F.transform("_words", lambda w: F.substring(w, 1, STEM)))
    )


_STEPS = ("_words", "_repeats", "_stems", "_terms", "_all", "_raw", "_posterior", "_class")


def _telling_stems(rows: DataFrame, size: int) -> list[str]:
    """The ``size`` stems whose presence differs most between domains, by the chi-squared statistic."""
    classes = range(len(DOMAINS))
    total = rows.agg(*(F.count_if(F.col("_label") == k) for k in classes)).first()
    everywhere = sum(total)
    held = (rows.select("_label", F.explode(F.array_distinct("_stems")).alias("stem")).groupBy("stem")
            .agg(F.count("*").alias("n"), *(F.count_if(F.col("_label") == k).alias(f"n{k}") for k in classes)))
    gap = sum(((F.col(f"n{k}") - F.col("n") * t / everywhere) ** 2 / (F.col("n") * t / everywhere)
               for k, t in enumerate(total) if t), F.lit(0.0))
    best = held.where("n >= 5").orderBy(gap.desc(), "stem").limit(size)
    return [r.stem for r in best.select("stem").collect()]


def train_domains(docs: DataFrame, labels: DataFrame, max_docs: int = 8000, stems: int = 1500) -> PipelineModel | None:
    """Domain classifier from at most ``max_docs`` labelled documents, taken in the order of a hash of their id.

    Returns None if the labelled documents are too few or too much alike to tell domains apart.
    """
    known = labels.select("doc_id", domain().cast("double").alias("_label")).where(
        "_label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = stage(_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).drop("text", "_words"),
                 "labelled")
    vocabulary = _telling_stems(rows, stems)
    if not vocabulary or rows.select("_label").distinct().count() < 2:
        return None
    terms = CountVectorizerModel.from_vocabulary(vocabulary, "_stems", "_terms").setBinary(True)
    parts = VectorAssembler(inputCols=["_terms", "_repeats"], outputCol="_all")
    fit = LogisticRegression(featuresCol="_all", labelCol="_label", rawPredictionCol="_raw",
                             probabilityCol="_posterior", predictionCol="_class", family="multinomial",
                             regParam=0.003, elasticNetParam=0.5, maxIter=40)
    return PipelineModel([terms, parts, fit.fit(parts.transform(terms.transform(rows)))])


def posteriors(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``docs`` with n_tokens and posterior: the probability of each of DOMAINS, alike for all without a model."""
    ready = _features(docs)
    if model is None:
        return ready.withColumn("posterior", F.array(*[F.lit(1 / len(DOMAINS))] * len(DOMAINS))).drop(*_STEPS)
    p = vector_to_array("_posterior")
    padded = F.array(*(F.coalesce(F.get(p, F.lit(k)), F.lit(0.0)) for k in range(len(DOMAINS))))
    return model.transform(ready).withColumn("posterior", padded).drop(*_STEPS)


def _rate(prices: list[float]) -> Column:
    """The rate of a document when each domain takes off its price per unit of probability."""
    return F.greatest(F.lit(0.0), sum((-p * F.get("posterior", F.lit(k)) for k, p in enumerate(prices)), F.lit(1.0)))


def fit_rates(scored: DataFrame, targets: dict[str, float] = TARGETS, pull: float = 0.05, tolerance: float = 1e-3) -> Column:
    """Rate of each row of ``scored`` (n_tokens, posterior) as a column expression.

    ``targets`` are the domains' shares of the corpus's tokens. The gradient of a document's rate is the
    residuals of its domains, weighted by its probabilities, so the sum of all steps so far is one price per
    domain, and the projection onto nonnegative rates is taken from that sum. Residuals weigh the more the
    smaller a domain, which keeps steps of length 1 stable. Steps start from prices carried on in the direction
    of the last step (Nesterov's momentum), as a rare domain's price has a long way to go. Only one total per
    domain leaves the executors in a step. Stops when no step moves a price by ``tolerance``, which a ``pull``
    above 0 makes sure of.
    """
    prices = ahead = [0.0] * len(DOMAINS)
    slow = math.sqrt(pull / (1 + pull))
    size, weights = 0.0, []
    while True:
        row = scored.agg(*(F.sum(F.col("n_tokens") * _rate(ahead) * F.get("posterior", F.lit(k)))
                           for k in range(len(DOMAINS)))).first()
        tokens = [x or 0.0 for x in row]
        if not size:
            size = sum(tokens)
            if not size:
                break
            weights = [size / max(x, 1e-3 * size) for x in tokens]
        moved = [(p + w * (x / size - targets[d])) / (1 + pull)
                 for p, w, x, d in zip(ahead, weights, tokens, DOMAINS)]
        going = any(abs(a - b) >= tolerance for a, b in zip(ahead, moved))
        ahead = [m + (1 - slow) / (1 + slow) * (m - p) for m, p in zip(moved, prices)]
        prices = moved
        if not going:
            break
    return _rate(prices)


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, leave_out=()) -> DataFrame:
    """``docs`` with n_tokens, posterior and rate; without tokens at all every rate is 1.

    Null and empty texts have no tokens; they get the rate of their posterior like any other document. Input
    columns of these names are replaced.
    """
    scored = stage(posteriors(docs, train_domains(docs, labels)).drop(*leave_out), "posteriors")
    return scored.withColumn("rate", fit_rates(scored, targets))


def mix_to_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens, domain probabilities and fitted rate."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    mixed = mix(docs, read(spark, base_dir, "labels"), leave_out=("text",))
    shares = (F.get("posterior", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(DOMAINS))
    return mixed.select("doc_id", "n_tokens", *shares, "rate")
