"""Language identification with a string kernel.

The kernel of two texts counts the character n-grams (n = 1..3, a blended spectrum) present in both, divided
by the root of the product of their numbers of n-grams. Nyström landmarks give its feature space, in which a
one-versus-rest ridge regression is fitted. As its score is linear in a text's n-gram presence, landmarks and
weights fold into one matrix, and a block of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartta.llm.common import annotate, fold, read

BUCKETS = 1 << 14
UNKNOWN = "und"
_BLOCK = 128  # texts scored by one product
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@cache
def _letters() -> np.ndarray:
    """Code point -> its lower-case letter, or a blank for anything but letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint64)


def ngrams(text: bytes | None) -> np.ndarray | None:
    """Buckets of the n-grams present in a UTF-8 text; None if it has no letter."""
    codes = _letters()[np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    if not (codes != 32).any():
        return None
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    one = codes * np.uint64(_MIX[0])
    two = (one[:-1] ^ codes[1:]) * np.uint64(_MIX[1])
    three = (two[:-1] ^ codes[2:]) * np.uint64(_MIX[2])
    return (np.concatenate([one, two, three]) >> np.uint64(64 - 14)).astype(np.int64)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # buckets x languages

    def score(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        """Language and its share of the positive responses, 0 to 1, of each text."""
        names, scores = [], []
        present = np.zeros((min(_BLOCK, len(texts)), BUCKETS), np.float32)
        for start in range(0, len(texts), _BLOCK):
            block = texts[start:start + _BLOCK]
            present.fill(0)
            lettered = np.zeros(len(block), bool)
            for i, text in enumerate(block):
                if (at := ngrams(text)) is not None:
                    present[i, at] = 1
                    lettered[i] = True
            response = np.maximum(present[:len(block)] @ self.weights, 1e-9)
            best = response.argmax(1) if self.languages else np.zeros(len(block), int)
            share = response.max(1, initial=0) / np.maximum(response.sum(1), 1e-9)
            known = lettered & bool(self.languages)
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += np.where(known, share, 0.0).astype(float).tolist()
        return names, scores


def _sample(labelled: DataFrame, max_docs: int) -> DataFrame:
    """At most ``max_docs`` labelled rows, taken in turns from the languages, in the order of a hash of the id."""
    order = (F.xxhash64("doc_id"), "doc_id")
    turn = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    # Each of 64 parts of a language gives up to four times its share, so no task ranks a whole language.
    ids = (labelled.select("doc_id", "lang").where("lang is not null and doc_id is not null")
           .withColumn("part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(64)))
           .withColumn("turn", turn("lang", "part")).where(F.col("turn") <= max_docs // 16 + 1)
           .withColumn("turn", turn("lang")).orderBy("turn", "lang").limit(max_docs))
    chosen = labelled.sparkSession.createDataFrame(
        [(r.doc_id,) for r in ids.select("doc_id").collect()], "doc_id long")
    return labelled.join(F.broadcast(chosen), "doc_id", "left_semi").where("lang is not null").limit(max_docs)


def train(labelled: DataFrame, max_docs: int = 1200, landmarks: int = 300, ridge: float = 1e-3) -> Model:
    """Fits the classifier on text and lang of at most ``max_docs`` rows of ``labelled`` (doc_id, text, lang).

    Rows without a language or without letters teach nothing; without any such row every text is ``und``.
    """

    def pack(texts: pa.Array) -> list:
        out = []
        for text in texts.to_pylist():
            flags = np.zeros(BUCKETS, bool)
            if (at := ngrams(text)) is not None:
                flags[at] = True
            out.append(np.packbits(flags).tobytes())
        return [out]

    sample = annotate(_sample(labelled, max_docs).select("doc_id", "text", "lang"), "text", "grams binary", pack,
                      ("text",))
    rows = sorted((r.doc_id, r.lang, bytes(r.grams)) for r in sample.collect() if any(r.grams))
    languages = sorted({lang for _, lang, _ in rows})
    if not rows:
        return Model([], np.zeros((BUCKETS, 1), np.float32))
    x = np.unpackbits(np.frombuffer(b"".join(g for *_, g in rows), np.uint8)).reshape(len(rows), BUCKETS)
    x = x.astype(np.float32)
    x /= np.sqrt(x.sum(1, keepdims=True))
    y = np.array([[lang == name for name in languages] for _, lang, _ in rows], float)
    marks = x[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    value, vector = np.linalg.eigh((marks @ marks.T).astype(float))
    root = vector / np.sqrt(np.maximum(value, 1e-6))
    features = (x @ marks.T).astype(float) @ root
    fitted = np.linalg.solve(features.T @ features + ridge * len(rows) * np.eye(root.shape[1]), features.T @ y)
    return Model(languages, (marks.T @ (root @ fitted)).astype(np.float32))


def identify(docs: DataFrame, model: Model, leave_out=()) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0. Input columns of these names are replaced.
    """
    return annotate(docs, "text", "lang_pred string, score double",
                    lambda texts: list(model.score(texts.to_pylist())), leave_out)


def training_rows(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    return docs.where(fold("doc_id", folds) != held_out)


def language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; those of one fold in four teach the model nothing."""
    docs = read(spark, base_dir, "documents")
    model = train(training_rows(docs))
    found = identify(docs.select("doc_id", "text"), model, leave_out=("text",))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
