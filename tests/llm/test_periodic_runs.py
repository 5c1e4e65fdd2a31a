"""Periodic runs against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from kartta.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs, run_digests

COLUMNS = "doc_id long, text string, runs string, collapsed int, place string"  # two names clash


def _runs(words, min_length, min_exponent):
    found = set()
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            part = words[i:end + p]
            shorter = any(part[q:] == part[:-q] for q in range(1, p))
            if len(part) >= max(min_length, min_exponent * p) and not shorter:
                found.add((i, len(part), p))
            i = max(end, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(dice, length):
    words = [dice.randrange(dice.choice([1, 2, 3, 40])) for _ in range(length)]
    if words and dice.random() < 0.7:
        at = dice.randrange(length)
        period = min(dice.randrange(1, 30), length - at)
        words[at:] = [words[at + i % period] for i in range(length - at)]
    return words


def test_lyndon_lengths_equal_their_definition():
    dice = random.Random(1)
    for _ in range(300):
        words = [dice.randrange(3) for _ in range(dice.randrange(30))]
        ranks = np.unique(words, return_inverse=True)[1].tolist()
        smaller = [next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) for i in range(len(ranks))]
        assert lyndon_lengths(ranks) == [j - i for i, j in enumerate(smaller)]


def test_all_runs_are_found():
    dice = random.Random(2)
    for _ in range(300):
        words = _repetitive(dice, dice.randrange(50))
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == _runs(words, 2, 2)


def test_runs_of_documents(spark):
    dice = random.Random(3)
    texts = [" ".join(f"w{w}" for w in _repetitive(dice, dice.randrange(150))) for _ in range(150)]
    texts += [None, "", " \n\t ", "one", "same " * 23, "same " * 24, "no break é " * 30, texts[0], "a b c " * 40_000]
    rows = [(i, t, "x", 1, "kept") for i, t in enumerate(texts)] + [(0, texts[0], "x", 1, "kept"), (None, "a " * 30, "x", 1, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    for least, exponent in ((24, 3), (5, 2)):
        got = periodic_runs(docs, least, exponent).collect()
        assert len(got) == len(rows)
        for row in got:
            if row.doc_id == len(texts) - 1:
                assert [tuple(r) for r in row.runs] == [(0, 120_000, 3)] and row.collapsed == "a b c"
                continue
            words = (texts[row.doc_id] or "").encode().split() if row.doc_id is not None else [b"a"] * 30
            want = _runs(words, least, exponent)
            lost = {i for s, n, p in want for i in range(s + p, s + n)}
            assert [tuple(r) for r in row.runs] == want and row.n_words == len(words)
            assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in lost)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_strongest_run_is_compared_exactly(spark):
    first = " ".join(["a b c"] * 9)
    docs = spark.createDataFrame([(1, f"{first} x {'d e ' * 13} y {'f g ' * 13}"), (2, "nothing here")], "doc_id long, text string")
    one, two = run_digests(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 28, 26, 2, 13_000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
