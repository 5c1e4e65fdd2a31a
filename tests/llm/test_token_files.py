"""Token files: exact round trips of texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kartta.llm import token_files
from kartta.llm.token_files import EliasFano, TokenFile
from kartta.session import work_root


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("values", [[], [0], [5], [0] * 700, list(range(1000)), [0, 2**40], [3, 3, 2**63, 2**64 - 1]])
def test_rising_numbers(values):
    coded = EliasFano.encode(np.array(values, np.uint64))
    back, end = EliasFano.parse(memoryview(b"12345678" + coded.to_bytes()), 8)
    assert back.all().tolist() == values and [back[i] for i in range(len(values))] == values
    assert end == 8 + len(coded.to_bytes())


def test_random_rising_numbers_take_little_space():
    dice = np.random.default_rng(6)
    values = np.cumsum(dice.integers(0, 1000, 20_000))
    coded = EliasFano.encode(values)
    assert coded.all().tolist() == values.tolist()
    assert all(coded[i] == values[i] for i in range(0, 20_000, 37))
    assert len(coded.to_bytes()) * 8 < 12 * len(values)


def _texts():
    dice = random.Random(7)
    words = "The don't it's 2024 naïve été Å 漢字かな ΣΑΣ <|endoftext|> a b ́x!?   \x1c \x85 I'LL".split(" ")
    mixed = ["".join(dice.choice(words) + dice.choice([" ", "\n", "\t\r\n", "  "]) for _ in range(60)) for _ in range(40)]
    return [None, "", " \n", "word", *mixed, "long text " * 50_000, mixed[0]]


@pytest.mark.parametrize("file_ids", [16_000_000, 500])
def test_round_trip(spark, monkeypatch, tokenizer, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    coder = Tokenizer.from_str(tokenizer)
    rows = [(i * 7 - 20, t, 5) for i, t in enumerate(_texts())] + [(None, "no id", 5), (8, "again", 5), (8, "again", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(6)
    path = f"{work_root(spark)}/token-files-{random.getrandbits(64):x}"
    token_files.write_token_files(docs, path, tokenizer)
    got = sorted((tuple(r) for r in token_files.read_token_files(spark, path).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    start, want = 0, {}
    for i, text, _ in rows:
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 1]
        want.setdefault(i, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for i, at, size, crc in got:
        assert at == start and (size, crc) in want[i]
        want[i].remove((size, crc))
        start += size

    files = spark.read.format("binaryFile").load(path).select("content").collect()
    read = {}
    for file in (TokenFile(bytes(f.content)) for f in files):
        read |= {name: file.ids(i).tolist() for i, name in enumerate(file.doc_ids())}
    assert read[1] == [*coder.encode(rows[3][1], add_special_tokens=False).ids, 1]


def test_no_documents(spark, tokenizer):
    path = f"{work_root(spark)}/token-files-{random.getrandbits(64):x}"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer)
    assert token_files.read_token_files(spark, path).count() == 0
