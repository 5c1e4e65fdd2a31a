"""Near-duplicate embeddings, found cell by cell.

Spherical k-means cuts the sphere into cells. A vector is at home in the cell of its nearest centre and
visits every cell whose boundary is near enough for a partner to live there, so each home vector meets all its
partners in its home cell and none is missed. Homes and visitors are compared in blocks of bounded size by
matrix products; a comparison returns link counts and each vector's lowest linked neighbour, never all pairs.
Equal vectors are compared once.
"""

from __future__ import annotations

import math
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.llm.bktree import lowest_linked
from kartta.llm.common import read, stage
from kartta.operators.components import connected_components

BLOCK = 8192
_PACKED = "vec_id long, vector binary"


def _pack(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector as packed doubles; null for vectors that cannot link."""

    def run(batches):
        for batch in batches:
            packed = []
            for v in batch.column(1).to_pylist():
                good = v and None not in v and all(map(math.isfinite, v)) and any(v)
                packed.append(struct.pack(f"<{len(v)}d", *v) if good else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, _PACKED)


def _units(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    x = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, dim)
    x = x / np.abs(x).max(1, keepdims=True)  # keeps squares of very large or small components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """k unit centres for the unit vectors ``x``."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(passes):
        cell = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return centres


def _place(classes: DataFrame, centres: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """A row for each cell that a vector lives in or visits.

    A partner at angle t or less in another cell lies beyond the plane midway between both centres, so the
    vector itself is at most sin(t) away from that plane.
    """
    reach = math.sqrt(1 - cosine * cosine) + 1e-9

    def run(batches):
        for batch in batches:
            dims = np.array([len(v) // 8 for v in batch["vector"].to_pylist()])
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                part = batch.take(pa.array(rows))
                c = centres.get(int(dim), np.ones((1, dim)) / math.sqrt(dim))
                near = _units(part["vector"], int(dim)) @ c.T
                home = near.argmax(1)
                apart = np.linalg.norm(c[:, None] - c[None], axis=2)[home]
                row, cell = np.nonzero(near.max(1, keepdims=True) - near <= reach * apart)
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), dim, np.int32)), pa.array(cell.astype(np.int32)),
                     pa.array(home[row] == cell), part["id"], part["n"], part["vector"]],
                    ["dim", "cell", "home", "id", "n", "vector"])

    return classes.mapInArrow(run, "dim int, cell int, home boolean, id long, n long, vector binary")


def _compare(cosine: float):
    def run(homes: pa.Table, others: pa.Table) -> pa.Table:
        schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("low", pa.int64())])
        if not len(homes) or not len(others):
            return schema.empty_table()
        dim = homes["dim"][0].as_py()
        x, y = _units(homes["vector"], dim), _units(others["vector"], dim)
        a, b, weight = (t.to_numpy() for t in (homes["id"], others["id"], others["n"]))
        links, found = np.zeros(len(a), np.int64), []
        for start in range(0, len(a), 512):
            i, j = np.nonzero(x[start:start + 512] @ y.T >= cosine)
            i += start
            other = a[i] != b[j]
            i, j = i[other], j[other]
            np.add.at(links, i, weight[j])
            # Links of this slice, thinned to a lowest neighbour each, so the links kept stay few.
            ids, where = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
            found.append((ids, lowest_linked(ids, where[:len(i)], where[len(i):])))
        ids, low = (np.concatenate(c) for c in zip(*found))
        return pa.table([np.concatenate([a, ids]), np.concatenate([links, np.zeros(len(ids), np.int64)]),
                         np.concatenate([a, low])], schema=schema)

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, sample: int = 20_000) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding).

    Vectors link at a cosine of at least ``cosine``, and only with vectors of as many components. Null, empty
    and zero vectors and those with null or non-finite components link with nothing. One vector of each
    component, that with the smallest vec_id, is kept. Centres are fitted on at most ``sample`` vectors; that
    changes the cost, not the result.
    """
    packed = stage(_pack(vectors).withColumn("key", F.md5("vector")), "vectors")
    classes = stage(packed.where("vector is not null and vec_id is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")), "classes")
    count = classes.count()
    by_dim: dict[int, list[bytes]] = {}
    for row in classes.orderBy("key").limit(sample).select("vector").collect():
        by_dim.setdefault(len(row.vector) // 8, []).append(bytes(row.vector))
    cells = max(1, round(math.sqrt(count) / 30))
    centres = {d: spherical_kmeans(_units(pa.array(v), d), min(cells, len(v))) for d, v in by_dim.items()}

    placed = stage(_place(classes.select("id", "n", "vector"), centres, cosine), "cells")
    sizes = placed.groupBy("dim", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK).cast("int").alias("home_blocks"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("home_blocks > 0")
    sized = placed.join(F.broadcast(sizes), ["dim", "cell"])  # one row per cell
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    homes = sized.where("home").select("dim", "cell", part("home_blocks").alias("a"), every("blocks").alias("b"),
                                       "id", "vector")
    others = sized.toDF(*sized.columns).select("dim", "cell", every("home_blocks").alias("a"), part("blocks").alias("b"), "id", "n", "vector")
    keys = ["dim", "cell", "a", "b"]
    met = stage(homes.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(
        _compare(cosine), "id long, links long, low long"), "links")
    found = connected_components(met.where("low <> id").select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    groups = stage(
        classes.select("key", "id", "n").join(links, "id", "left").join(found, F.col("id") == F.col("node"), "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                F.coalesce("component", "id").alias("component")), "groups")
    return packed.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(False)).alias("kept"))


def embedding_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates, its group and whether it represents the group."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"))
