"""Finds benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words. The words of a window are ordered by how many
documents hold them; since a window must be contained whole, its rarest word is the only prefix token needed:
a document without that word cannot hold the window. A document word that is a prefix token fixes where the
window would have to start; windows that would run over either end are dropped, the others compared word by
word.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from kartta.llm.common import read

WINDOW = 13
# ASCII letters are lower-cased, digits kept, all other ASCII characters part words.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_FOLD).split() if text else []


def _blocks(benchmark: DataFrame, block_chars: int):
    """The benchmark's items in blocks of about ``block_chars`` characters, one block at a time."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        yield [(r.item_id, words(r.text.encode())) for r in rows]


def _document_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How many documents hold each word of ``vocabulary``."""

    def run(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                held.update(vocabulary.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())],
                                         names=["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def _index(items, held: dict[bytes, int]) -> dict[bytes, list]:
    """Prefix token -> [(place of the token in the window, window, item ids)]."""
    windows = defaultdict(set)
    for item, ws in items:
        for i in range(max(1, len(ws) - WINDOW + 1) if ws else 0):
            windows[tuple(ws[i:i + WINDOW])].add(item)
    index = defaultdict(list)
    for window, ids in windows.items():
        place = min(range(len(window)), key=lambda i: (held.get(window[i], 0), window[i], i))
        if all(w in held for w in window):  # else no document holds it
            index[window[place]].append((place, list(window), sorted(ids)))
    return dict(index)


def _find(ws: list[bytes], index: dict[bytes, list], hit: np.ndarray, items: set[int]) -> None:
    for i, w in enumerate(ws):
        for place, window, ids in index.get(w, ()):
            start, end = i - place, i - place + len(window)
            if start >= 0 and end <= len(ws) and ws[start:end] == window:
                hit[start:end] = True
                items.update(ids)


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = 20_000_000,
                       leave_out=()) -> DataFrame:
    """``docs`` with n_words, n_hit, n_items, item_ids, items_sha256 and contaminated.

    n_hit counts the words inside any occurrence of a window, n_items the items that have one. A document is
    contaminated if at least one word in twenty is hit. Null and empty texts have no words; items without
    words or without an id match nothing; an empty benchmark contaminates nothing. The benchmark is held in
    memory in blocks of ``block_chars`` characters; each further block is one more step over the documents.
    Input columns named like a new one are replaced.
    """
    out = docs.withColumn("hit_bits", F.lit(None).cast("binary")).withColumn(
        "item_ids", F.array().cast("array<long>"))
    for items in _blocks(benchmark, block_chars):
        vocabulary = frozenset(w for _, ws in items for w in ws)
        index = _index(items, _document_counts(docs, vocabulary)) if vocabulary else {}
        out = _search(out, index)
    ids = F.sort_array(F.transform("item_ids", lambda i: i.cast("string")))
    return (
        out.withColumn("n_items", F.size("item_ids").cast("long"))
        .withColumn("items_sha256", F.sha2(F.array_join(ids, ","), 256))
        .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
        .drop("hit_bits", *leave_out)
    )


def _search(docs: DataFrame, index: dict[bytes, list]) -> DataFrame:
    """One step over the documents: adds the hits and items of one block to those found before."""
    found = _parse_datatype_string("n_words long, n_hit long, hit_bits binary, item_ids array<long>")
    carried = docs.drop(*found.names).schema.fields

    def run(batches):
        for batch in batches:
            rows = []
            for text, bits, ids in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["hit_bits"].to_pylist(),
                                       batch["item_ids"].to_pylist()):
                ws = words(text)
                if index.keys().isdisjoint(ws):
                    hit, items = None, ids
                else:
                    hit, items = np.zeros(len(ws), bool), set(ids)
                    _find(ws, index, hit, items)
                if bits is not None:
                    old = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(ws)).astype(bool)
                    hit = old if hit is None else hit | old
                n_hit = 0 if hit is None else int(hit.sum())
                rows.append((len(ws), n_hit, np.packbits(hit).tobytes() if n_hit else None, sorted(items)))
            new = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 4,
                                                  (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in carried), *new],
                                             names=[*(f.name for f in carried), *found.names])

    return docs.drop("n_words", "n_hit").mapInArrow(run, StructType([*carried, *found.fields]))


def benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the items found and the verdict."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read(spark, base_dir, "benchmark"), leave_out=("text",)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids")
