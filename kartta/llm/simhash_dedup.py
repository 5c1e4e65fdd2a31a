"""SimHash near-duplicates, linked through BK-trees.

Documents with equal fingerprints are one class from the start. Two fingerprints at most r bits apart agree
in at least one of r + 1 blocks of bits, so each class goes to one shard per block, and every shard gets a
BK-tree that is searched along the edges within the radius only. Shards of more than ``TREE_SIZE``
fingerprints are cut into several trees; each part is then searched in every tree of its shard, so no tree
grows with the data and no link is lost. A search returns each fingerprint's lowest linked neighbour group,
never all pairs.
"""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kartta.llm import bktree
from kartta.llm.common import annotate, read, stage
from kartta.operators.components import connected_components

TREE_SIZE = 1024
_SLICE = 4096  # fingerprints searched at a time, which bounds the pairs in memory

# For every byte value a 64-bit word of eight 8-bit counters, one per bit of the byte.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``."""
    octets = hashes.view(np.uint8).reshape(-1, 8)
    count = np.zeros(64, np.int64)
    for i in range(0, len(octets), 255):  # a counter holds 255 at most
        count += _SPREAD[octets[i:i + 255]].sum(0, dtype=np.uint64).view(np.uint8)
    return int(np.packbits(count * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text's word shingles, repeats included, as a signed 64-bit number.

    Words part at ASCII blanks, A-Z is lower-cased; a text of fewer words is one shingle, one without words 0.
    """
    ws = text.lower().split() if text else []
    if not ws:
        return 0
    joined = b" ".join(ws)
    ends = list(accumulate(len(w) + 1 for w in ws))
    starts = [0, *ends[:-shingle]]
    spans = map(slice, starts, (e - 1 for e in ends[shingle - 1:] or ends[-1:]))
    return _majority(np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64))


def _links(batches, radius: int):
    """From rows (tree, queries) of fingerprints with ids: each id and the lowest id linked to it."""
    for batch in batches:
        sizes = batch["tree"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        more = batch["queries"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes + more) // _SLICE)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            tree, queries = (batch[n].slice(start, end - start).flatten() for n in ("tree", "queries"))
            (values, ids), (asked, asked_ids) = (
                (x.field("fp").to_numpy(zero_copy_only=False).view(np.uint64), x.field("id").to_numpy(
                    zero_copy_only=False)) for x in (tree, queries))
            shards = np.repeat(np.arange(end - start), sizes[start:end])
            forest = bktree.build(values, shards)
            alone = more[start:end][shards] == 0  # without queries of its own a tree is searched for its items
            here = np.concatenate([np.flatnonzero(alone), np.arange(len(values), len(values) + len(asked))])
            query, node = bktree.search(
                values, forest, np.concatenate([values[alone], asked]),
                np.concatenate([shards[alone], np.repeat(np.arange(end - start), more[start:end])]), radius)
            all_ids = np.concatenate([ids, asked_ids])
            low = bktree.lowest_linked(all_ids, here[query], node)
            linked = low != all_ids
            yield pa.RecordBatch.from_arrays([pa.array(all_ids[linked]), pa.array(low[linked])], names=["a", "b"])


def linked_fingerprints(classes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ids of ``classes`` (fp, id; fp unique) that join all classes within ``radius`` bits."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fp", a).bitwiseAND((1 << b - a) - 1).alias("bits"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))
    placed = classes.select(F.inline(blocks), "fp", "id")
    shared = placed.groupBy("block", "bits").agg(F.count("*").alias("n")).where("n > 1").select(
        "block", "bits", F.ceil(F.col("n") / TREE_SIZE).cast("int").alias("parts"))
    parts = (
        placed.join(shared, ["block", "bits"])
        .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
        .groupBy("block", "bits", "part", "parts").agg(F.collect_list(F.struct("fp", "id")).alias("members"))
    )
    pairs = (
        parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("block", "bits", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
        .agg(F.collect_list("members").alias("m"))
        .select(F.get("m", F.lit(0)).alias("tree"), F.get("m", F.lit(1)).alias("queries"))
    )
    return pairs.mapInArrow(lambda batches: _links(batches, radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fp (signed 64-bit SimHash) and component_id of every row of ``docs``.

    component_id is the smallest doc_id reachable over links between fingerprints at most ``radius`` bits
    apart. Null, empty and blank texts have fingerprint 0 and link like any other. A row without doc_id gets
    the component of its fingerprint, null if no such document has an id.
    """
    prints = stage(annotate(docs.select("doc_id", "text"), "text", "fp long",
                            lambda texts: [[fingerprint(t, shingle) for t in texts.to_pylist()]], ("text",)), "prints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    links = linked_fingerprints(classes.where("id is not null"), radius)
    found = connected_components(links)
    groups = stage(classes.join(found, classes.id == found.node, "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")), "groups")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, from each group of near-duplicates."""
    kept = near_duplicates(docs, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def simhash_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    return near_duplicates(read(spark, base_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
