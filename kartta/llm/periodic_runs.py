"""Finds periodic runs of words, such as a sentence that a text repeats over and over.

A run is a longest possible stretch of words that repeats with a smallest period. Every run holds a Lyndon word
as long as its period, under the order of words or under the reverse order. The first phase of Baier's suffix
sorter groups suffixes by their longest Lyndon prefix, so it is run under both orders and its group sizes are the
candidates; comparing a candidate with what stands one period later gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartta.llm.common import annotate

GROUP_WORDS = 1_000_000  # texts are searched together up to this many words, which bounds a task's memory


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at every place of ``ranks`` (0 and up, without gaps).

    Groups are visited from the highest down. A group's members share the prefix u; the nearest place before a
    member that lies in a lower group has a prefix that u (repeated, where several members follow) extends, so it
    moves to a new group just above its old one.
    """
    top = max(ranks, default=-1)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, r in enumerate(ranks):
        members[r].append(i)
    group, size = list(ranks), [1] * (top + 1)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    length, before = [0] * len(ranks), list(range(-1, len(ranks) - 1))
    now = top
    while now >= 0:
        here = [i for i in members[now] if group[i] == now]
        for i in here:
            length[i] = size[now]
        followers: dict[int, int] = {}
        for i in here:
            place = before[i]
            while place >= 0 and length[place]:
                place = before[place]
            step = i
            while before[step] != place:  # later searches jump here at once
                before[step], step = place, before[step]
            if place >= 0:
                followers[place] = followers.get(place, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, n in followers.items():
            moved.setdefault((n, group[place]), []).append(place)
        for n, old in sorted(moved, reverse=True):
            new = len(size)
            size.append(size[old] + n * size[now])
            members.append(moved[n, old])
            for place in moved[n, old]:
                group[place] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        now = below[now]
    return length


def _matches(words: np.ndarray, at: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words from place ``at`` on, and how many before it, equal those ``shift`` places later.

    Blocks of 1, 2, 4, ... words are numbered by content, so every comparison takes one step per block size.
    """
    names = [np.unique(words, return_inverse=True)[1]]
    while 2 << len(names) <= len(words):
        half = 1 << len(names) - 1
        pairs = names[-1][:-half] * (len(words) + 1) + names[-1][half:]
        names.append(np.unique(pairs, return_inverse=True)[1])
    right, left = at.copy(), at.copy()
    for level in range(len(names) - 1, -1, -1):
        name, block = names[level], 1 << level
        for _ in range(2):  # the largest blocks may fit more than once
            fits = np.flatnonzero(right + shift + block <= len(words))
            fits = fits[name[right[fits]] == name[(right + shift)[fits]]]
            right[fits] += block
            fits = np.flatnonzero(left >= block)
            fits = fits[name[left[fits] - block] == name[(left + shift)[fits] - block]]
            left[fits] -= block
    return right - at, at - left


def find_runs(words: np.ndarray, min_length: int = 2, min_exponent: int = 2) -> np.ndarray:
    """Runs of ``words`` (whole numbers) as rows start, length, period, by start and then period.

    A run has at least ``min_length`` words and ``min_exponent`` (2 or more) periods.
    """
    ranks = np.unique(words, return_inverse=True)[1]
    found = [np.zeros((0, 3), np.int64)]
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        at = np.flatnonzero(period * min_exponent <= len(words))
        at = at[at + period[at] < len(words)]
        period = period[at]
        after, ahead = _matches(ranks, at, period)
        length = ahead + period + after
        whole = length >= np.maximum(min_length, min_exponent * period)
        found.append(np.stack([at - ahead, length, period], axis=1)[whole])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating_parts(words: np.ndarray, text: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """Stretches of ``words`` outside which no run can lie; ``text`` numbers each word's text, which ends in -1.

    Any few successive words of a run come again one period before or after, in the same run. ``few`` is the
    largest number for which that holds, so only stretches whose short sequences all repeat need a search.
    """
    few = max(1, min_length - 2 * min_length // min_exponent)
    if len(words) < min_length:
        return []
    last = len(words) - few + 1
    key = text[:last].astype(np.uint64)
    for i in range(few):
        key = (key ^ words[i:last + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(last + 2, np.int8)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    edge = np.diff(again)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + few - 1
    return [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= min_length]


def _search(texts: list[bytes], min_length: int, min_exponent: int) -> list[np.ndarray]:
    """The runs of each text."""
    number = defaultdict(count().__next__)
    split = [np.fromiter((*map(number.__getitem__, t.split()), -1), np.int64) for t in texts]
    sizes = [len(s) for s in split]
    starts = np.cumsum([0, *sizes])
    words, text = np.concatenate(split), np.repeat(np.arange(len(texts)), sizes)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for a, b in _repeating_parts(words, text, min_length, min_exponent):
        runs = find_runs(words[a:b], min_length, min_exponent)
        runs[:, 0] += a - starts[text[a]]
        found[text[a]].append(runs)
    return [np.concatenate(f) if f else np.zeros((0, 3), np.int64) for f in found]


def _without_repeats(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """``docs`` with the periodic runs of each text and the text without its repeats.

    Adds n_words, runs (start, length and period in words, by start and then period) and collapsed: the words
    that no run holds after its first period, joined by single spaces. Words are parted by ASCII white space;
    a null or blank text has none. Rows are independent: repeated ones get equal results. Input columns with the
    new names are replaced.
    """

    def label(texts: pa.Array) -> list:
        group, size, n_words, runs, collapsed = [], 0, [], [], []

        def finish():
            for text, found in zip(group, _search(group, min_length, min_exponent)):
                n_words.append(len(text.split()))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                collapsed.append(_without_repeats(text, found))
            group.clear()

        for text in texts:
            text = text.as_py() or b""
            group.append(text)
            size += len(text) // 6 + 1
            if size >= GROUP_WORDS:
                finish()
                size = 0
        if group:
            finish()
        return [n_words, runs, collapsed]

    fields = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return annotate(docs, "text", fields, label)


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most periods, exactly compared; of equal ones the first, then that with the shorter period."""
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    return F.get(F.array_sort(runs, lambda a, b: F.when(more(a, b) != 0, -F.signum(more(a, b))).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
        F.signum(a["period"] - b["period"])).cast("int")), F.lit(0))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its strongest run, and SHA-256 digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (
        periodic_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run())
        .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    )
