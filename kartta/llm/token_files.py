"""Writes texts as token ids to binary files in order of their ids, and reads them back.

A file holds the ids of many documents as one array. Where each document starts, and its doc_id, are rising numbers
in Elias-Fano form: the lower bits of each are packed side by side, the upper bits are set bits in a bit array, and
the place of every 256th set bit is kept so that one number can be looked up without reading the others. That takes
about 2 bits for each document plus the logarithm of its length, instead of 64.

Layout, little-endian: 8 bytes ``KTOKENS1``; seven 8-byte numbers: writing task, file within it, bytes per id,
documents, leading documents without a doc_id, ids, lowest doc_id; the Elias-Fano numbers of the starts (one more than
documents) and of the doc_ids less the lowest; the ids; a newline.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartta.llm.common import read, stage
from kartta.session import work_root

MAGIC = b"KTOKENS1"
FILE_IDS = 16_000_000  # a file is closed at this many ids; a longer document has a file of its own
STEP = 256
TOGETHER = 8_000_000  # bytes of text that are encoded at once
KNOWN_PARTS = 500_000  # different parts of texts that a worker remembers with their ids


class EliasFano:
    """Rising whole numbers from 0 up, in little more than 2 bits each beside their packed lower bits."""

    def __init__(self, count: int, width: int, lower: np.ndarray, upper: np.ndarray, places: np.ndarray):
        self.count, self.width, self.lower, self.upper, self.places = count, width, lower, upper, places

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        upper = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        upper[ones] = 1
        return EliasFano(n, width, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                         np.packbits(upper, bitorder="little"), ones[::STEP].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = struct.pack("<4q", self.count, self.width, len(self.lower), len(self.upper))
        return head + self.lower.tobytes() + self.upper.tobytes() + self.places.tobytes()

    @staticmethod
    def parse(data: memoryview, at: int) -> tuple[EliasFano, int]:
        count, width, lower, upper = struct.unpack_from("<4q", data, at)
        take = lambda start, size: np.frombuffer(data, np.uint8, size, start)
        places = -(-count // STEP)
        a, b, c = at + 32, at + 32 + lower, at + 32 + lower + upper
        return EliasFano(count, width, take(a, lower), take(b, upper), np.frombuffer(data, "<u4", places, c)), c + 4 * places

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number, found from the nearest kept place on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place, left = int(self.places[i // STEP]), i % STEP
        byte = place // 8
        bits = int(self.upper[byte]) >> place % 8 << place % 8
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = int(self.upper[byte])
        for _ in range(left):
            bits &= bits - 1
        high = byte * 8 + (bits & -bits).bit_length() - 1 - i
        start = i * self.width
        part = int.from_bytes(self.lower[start // 8:(start + self.width + 7) // 8].tobytes(), "little")
        return high << self.width | part >> start % 8 & (1 << self.width) - 1

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.width)
        bits = np.unpackbits(self.lower, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
        return high | (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)


class TokenFile:
    """One file's documents in order; ``ids(i)`` are those of the i-th."""

    def __init__(self, data: bytes):
        view = memoryview(data)
        if view[:8] != MAGIC:
            raise ValueError("not a token file")
        self.task, self.number, width, self.documents, self.nameless, self.size, self.lowest = struct.unpack_from("<7q", view, 8)
        self.starts, at = EliasFano.parse(view, 64)
        self.names, at = EliasFano.parse(view, at)
        self.all_ids = np.frombuffer(view, f"<u{width}", self.size, at)

    @staticmethod
    def build(task: int, number: int, width: int, names: list[int | None], ids: list[np.ndarray]) -> bytes:
        starts = np.cumsum([0, *map(len, ids)])
        known = [n for n in names if n is not None]
        lowest = known[0] if known else 0
        head = struct.pack("<7q", task, number, width, len(names), len(names) - len(known), starts[-1], lowest)
        past = np.array([n - lowest for n in known], np.uint64)
        return b"".join([MAGIC, head, EliasFano.encode(starts).to_bytes(), EliasFano.encode(past).to_bytes(),
                         np.concatenate(ids).astype(f"<u{width}").tobytes()])

    def ids(self, i: int) -> np.ndarray:
        return self.all_ids[self.starts[i]:self.starts[i + 1]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.nameless + [self.lowest + n for n in self.names.all().tolist()]


class Encoder:
    """Encodes texts part by part, each different part once.

    Fits tokenizers that drop white space and let no token span white space or the edge between letters and
    punctuation: a text's ids are then those of its parts. Words are cut only between an ASCII letter or digit and
    ASCII punctuation, not after an apostrophe, and not where they hold one of the tokenizer's special tokens.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for every core already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.number: dict[str, int] = {}

    def _ids(self, parts: list[str], letters: bool) -> list[list[int]]:
        """The ids of each part. Parts of ``letters`` alone take the tokenizer's steps together, which is faster."""
        if letters and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer:
            plain = self.tokenizer.normalizer.normalize_str(" ".join(parts))
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)
            if len(pieces) == len(parts):  # so each part is one piece
                tokenize = self.tokenizer.model.tokenize
                return [[t.id for t in tokenize(piece)] for piece, _ in pieces]
        return [e.ids for e in self.tokenizer.encode_batch(parts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        found = []
        parts = sorted(parts, key=str.isalpha)
        edge = bisect_left(parts, True, key=str.isalpha)
        for start, end, letters in ((0, edge, False), (edge, len(parts), True)):
            for at in range(start, end, 5000):  # the library's results take much more memory than the ids
                found += self._ids(parts[at:min(at + 5000, end)], letters)
        self.number.update(zip(parts, range(len(self.number), len(self.number) + len(found))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(f) for f in found])])

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``parts`` and where each part's ids start."""
        coded = parts.dictionary_encode()
        different = coded.dictionary.to_pylist()
        new = [p for p in different if p not in self.number]
        if not self.number or len(self.number) + len(new) > KNOWN_PARTS:
            self.number, self.ids, self.starts, new = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64), different
        if new:
            self._learn(new)
        at = np.fromiter(map(self.number.__getitem__, different), np.int64, len(different))[coded.indices.to_numpy()]
        return _gather(self.ids, self.starts, at)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each of ``texts``, strings without nulls."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        different = cut = coded.dictionary
        for edge in (r"([A-Za-z0-9])([!-/:-@\[-`{-~])", r"([!-&(-/:-@\[-`{-~])([A-Za-z0-9])"):
            cut = pc.replace_substring_regex(cut, edge, r"\1 \2")
        for token in self.special:
            cut = pc.if_else(pc.match_substring(different, token), different, cut)
        parts = pc.ascii_split_whitespace(cut)
        ids, starts = self._encode_parts(parts.flatten())
        ids, starts = _gather(ids, starts[parts.offsets.to_numpy()], coded.indices.to_numpy())
        return np.split(ids, starts[words.offsets.to_numpy()[1:-1]])


def _gather(values: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``at`` of ``values`` one after another, and where each then starts."""
    sizes = np.diff(starts)[at]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts[at] - ends[:-1], sizes) + np.arange(ends[-1])], ends


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python worker, which so keeps what it learnt."""
    return Encoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Writes the token ids of every text of ``docs`` (doc_id, text) to files in ``path``.

    ``tokenizer`` is the text of a tokenizer's JSON file. Each document ends with ``end_id``; a null text has no
    other id. Documents stand in ascending order of doc_id, those without one first; repeated ids are kept, in
    the order of their texts' hashes. Ids take two bytes where the vocabulary allows.
    """
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encoded(encoder: Encoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            ends = np.cumsum(pc.binary_length(texts).to_numpy()) // TOGETHER
            for part in np.split(np.arange(len(names)), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    yield from zip(names[part[0]:part[-1] + 1], encoder.encode(texts[part[0]:part[-1] + 1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        names, ids, size = [], [], 0
        out = lambda: pa.RecordBatch.from_arrays(
            [pa.array([TokenFile.build(task, number, width, names, ids)], pa.binary())], ["file"])
        for name, found in encoded(encoder, batches):
            found = np.append(found, np.uint32(end_id))
            if names and size + len(found) > FILE_IDS:
                yield out()
                names, ids, size, number = [], [], 0, number + 1
            names.append(name)
            ids.append(found.astype(f"<u{width}"))
            size += len(found)
        if names:
            yield out()

    order = ["doc_id", "hash"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("hash"))
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(run, "file binary")
    # The text writer puts down a value's bytes as they are, one file for each row.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: doc_id, start (ids before it in all files), n_tokens and ids_crc32.

    The CRC-32 is that of the ids as little-endian 32-bit numbers.
    """

    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                file = TokenFile(data.as_py())
                starts = file.starts.all().astype(np.int64)
                sums = [zlib.crc32(file.all_ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts[:-1], starts[1:])]
                same = lambda v: pa.array(np.full(file.documents, v, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [same(file.task), same(file.number), pa.array(file.doc_ids(), pa.int64()), pa.array(starts[:-1]),
                     pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    ["task", "number", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = stage(spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "task long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-rows")
    # One row for each file; only these pass through one task to be added up in order.
    sizes = rows.groupBy("task", "number").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.select("task", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return rows.join(placed, ["task", "number"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token ids, reads the files back and reports where each document stands in them.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    path = f"{work_root(spark)}/kartta/llm/{uuid.uuid4().hex}/tokens"
    write_token_files(read(spark, base_dir, "documents"), path, content)
    return read_token_files(spark, path)
