"""The text operators against brute-force versions, round trips and held-out rows.

All texts, pages, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kartta.llm import (bktree, decontaminate, embedding_dedup, language_id, line_dedup, main_text, mixing,
                        simhash_dedup, surrogates, warc)
from kartta.llm.common import fold
from kartta.operators.components import connected_components

DOCS = "doc_id long, text string, n_words string, fp string, rate string, score string"  # some names clash
WORDS = "the river runs past old stone mills where people once ground their corn by water".split()


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)], DOCS)


def _components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def _odd_texts():
    dice = random.Random(5)
    base = [" ".join(dice.choices(WORDS, k=60)) for _ in range(12)]
    near = [b.replace("river", "stream", 1) for b in base[:6]]
    return [None, "", " \n\t ", "one", "Two words", *base, *near, base[0], base[0].upper(), "x " * 30_000, "é ß 漢字"]


def test_components(spark):
    dice = random.Random(1)
    edges = [(dice.randrange(300), dice.randrange(300)) for _ in range(170)] + [(0, i) for i in range(500, 700)]
    edges += [(i, i + 1) for i in range(800, 840)]  # a long chain
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = _components({x for e in edges for x in e}, edges)
    assert found == {k: v for k, v in want.items() if k != v}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bk_tree_finds_all_within_the_radius():
    dice = np.random.default_rng(3)
    values = dice.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([values ^ (np.uint64(1) << np.uint64(b)) for b in range(0, 60, 7)]))
    shards = np.sort(dice.integers(0, 3, len(values)))
    query, node = bktree.search(values, bktree.build(values, shards), values, shards, 2)
    want = {(i, j) for i in range(len(values)) for j in range(len(values))
            if shards[i] == shards[j] and int(values[i] ^ values[j]).bit_count() <= 2}
    assert set(zip(query.tolist(), node.tolist())) == want


def _simhash(text, size=3):
    ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))] if ws else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [1024, 3])
def test_simhash_groups(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash_dedup, "TREE_SIZE", tree_size)
    texts = _odd_texts()
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(_docs(spark, texts)).collect()}
    prints = [_simhash(t) for t in texts]
    assert [got[i].fp % 2**64 for i in range(len(texts))] == prints
    linked = [(i, j) for i in got for j in got if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert {i: r.component_id for i, r in got.items()} == _components(got, linked)
    assert simhash_dedup.near_duplicates(_docs(spark, [])).count() == 0


def test_linked_fingerprints_in_split_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TREE_SIZE", 8)
    dice = random.Random(2)
    prints = list({c ^ sum(1 << dice.randrange(64) for _ in range(dice.randrange(4)))
                   for c in (5, 1 << 40) for _ in range(80)})
    rows = [((p + 2**63) % 2**64 - 2**63, i) for i, p in enumerate(prints)]
    links = simhash_dedup.linked_fingerprints(spark.createDataFrame(rows, "fp long, id long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    near = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints) if ((p ^ q) % 2**64).bit_count() <= 2]
    assert {i: found.get(i, i) for i in range(len(prints))} == _components(range(len(prints)), near)


def test_line_dedup(spark):
    shared, twice = "This line stands in very many documents", "This one stands in two documents only"
    texts = [None, "", f"a\n{shared}\nb", f"  {shared.upper()}\t\n{twice}", f"{shared}\n{shared}", f"{shared}\n",
             f"short\n{twice}", "short", "short"]
    got = {r.doc_id: r for r in line_dedup.keep_bitmaps(_docs(spark, texts)).withColumn("kept", line_dedup.kept_text()).collect()}
    assert [got[i].kept for i in range(9)] == ["", "", "a\nb", twice, "", f"{shared}\n", f"short\n{twice}", "short", "short"]
    assert [got[i].n_dropped for i in range(9)] == [0, 0, 1, 1, 2, 0, 0, 0, 0]
    assert [got[i].n_lines for i in range(9)] == [1, 1, 3, 2, 2, 2, 2, 1, 1]
    assert line_dedup.keep_bitmaps(_docs(spark, [])).count() == 0


def _hits(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    ws, hit, found = split(text), set(), set()
    for item, t in items:
        its = split(t)
        for k in range(max(1, len(its) - 12)) if its else ():
            window = its[k:k + 13]
            for i in range(len(ws) - len(window) + 1):
                if ws[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
    return len(ws), len(hit), found


@pytest.mark.parametrize("block_chars", [20_000_000, 150])
def test_decontamination(spark, block_chars):
    dice = random.Random(9)
    passage = " ".join(dice.choices(WORDS, k=30))
    items = [(10, passage), (9, "Short item, four"), (11, None), (12, "!!"), (13, passage[:120]), (2, "the the the")]
    texts = [*_odd_texts(), f"Before. {passage.upper()} after", f"x {passage[:70]}", "short ITEM? four!", "the " * 50]
    got = decontaminate.find_contamination(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                                           block_chars)
    for r in got.collect():
        n, hit, found = _hits(texts[r.doc_id], items)
        ids = ",".join(sorted(map(str, found)))
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found)), texts[r.doc_id]
        assert r.items_sha256 == hashlib.sha256(ids.encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
    none = decontaminate.find_contamination(_docs(spark, texts), spark.createDataFrame([], "item_id long, text string"))
    assert none.where("contaminated").count() == 0 and none.count() == len(texts)


def test_language_id_on_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language_id.train(language_id.training_rows(docs), max_docs=300, landmarks=80)
    got = language_id.identify(docs, model).where(fold("doc_id", 4) == 2)
    right, n = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * n and got.where("score < 0 or score > 1").isEmpty()
    odd = language_id.identify(_docs(spark, [None, "", "123 !?", "the river and the mill"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "en"]
    untaught = language_id.train(docs.limit(0))
    assert language_id.identify(_docs(spark, ["text"]), untaught).first().lang_pred == "und"


def test_embeddings_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    dice = np.random.default_rng(4)
    x = dice.normal(size=(1000, 8))
    x[400:700] = x[:300] + dice.normal(size=(300, 8)) * 0.3
    x[700:900] = x[0]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [None, [], [0.0] * 8, [1.0, None], [math.nan] * 8, [math.inf] * 8, [1.0, 2.0]]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    low = _components(range(1000), list(zip(*map(np.ndarray.tolist, np.nonzero(near)))))
    for i in range(1000):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, low[i], low[i] == i)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(2000, 2007)) and len(got) == 1007


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- no --><main><article><header><h1>Title &amp; more</h1></header>
<p>First <b>bold</b>\n  text, a&nbsp;&lt;tag&gt;.<br>Same block.<p>Second <a href="x">linked</a> one.
<aside>Related</aside><form><input><label>Mail</label></form><ul><li>Item</ul></article>
<section id="comments"><p>A reader's comment, long enough to look like text.</p></section></main>
<div class="sidebar">Side</div><footer>&copy; Us</footer></body></html>"""


def test_main_text(spark):
    want = "Title & more\nFirst bold text, a <tag>. Same block.\nSecond linked one.\nItem"
    plain = "<body><div class='menu'><a href=a>Home</a></div><div><p>" + "Long text of a page. " * 9 + "</p></div></body>"
    long = "<article>" + "<p>Some words here.</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame(enumerate([PAGE, None, "", plain, long, "<", "<nav>x"]), "page_id long, html string")
    got = [r.text for r in main_text.extract(pages).orderBy("page_id").collect()]
    assert got[:4] == [want, "", "", ("Long text of a page. " * 9).strip()]
    assert got[4] == "\n".join(["Some words here."] * 20_000) and got[6] == ""


@pytest.mark.parametrize("around", [
    "<article class='post category-legal tag-ads'>{}</article>", "<div class='content has-sidebar'>{}</div>",
    "<form id='aspnetForm'><div>{}</div></form>", "<main><div class='comments-open header-fixed'>{}</div></main>"])
def test_names_of_the_whole_page_do_not_hide_its_text(around):
    text = "\n".join(f"Paragraph {i} tells of a river, a mill and the people who lived there." for i in range(8))
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    extra = "<div class='sidebar'>Popular today.</div><form><label>Your mail</label></form>"
    talk = "<div id='comments'>" + "<p>I have seen this mill, and it was a fine one.</p>" * 20 + "</div>"
    assert main_text.main_text("<body class='header-fixed'>" + around.format(body + extra) + "</body>") == text
    assert main_text.main_text(f"<body><div>{body}</div>{talk}</body>") == text


def test_min_cut_is_the_cheapest_labelling():
    dice = random.Random(6)
    for _ in range(30):
        costs = [(dice.random(), dice.random()) for _ in range(7)]
        edges = {(i, j): dice.random() / 2 for i in range(7) for j in range(i + 1, 7) if dice.random() < 0.4}
        price = lambda kept: (sum(drop if k else keep for k, (keep, drop) in zip(kept, costs))
                              + sum(c for (i, j), c in edges.items() if kept[i] != kept[j]))
        best = min(price([n >> i & 1 for i in range(7)]) for n in range(128))
        assert price(main_text.min_cut(costs, edges)) == pytest.approx(best)


def test_surrogates(spark):
    texts = ["Mail anna.berg7@mail.example.com or ANNA.BERG7@mail.example.com, call +1 (212) 555-0199.",
             "Frau Schmidt (10.20.30.40) paid with 4539 1488 0343 6467, then 4539148803436467; Mr Stone did not.",
             "key = 24be64439e3e49cf46b2d7c90f3602a3d0b907ff", None, "", "nothing 12 to 2.0 hide"]
    texts += [f"host 10.0.{i // 200}.{i % 200}" for i in range(400)]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(_docs(spark, texts), "secret").collect()}
    a, b, c = (got[i].text for i in range(3))
    mails = re.findall(r"[\w.]+@[\w.]+\.com", a)
    assert len(mails) == 2 and mails[0].lower() == mails[1].lower() and "anna" not in a.lower() and "555-0199" not in a
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", a) and re.match(r"Frau [A-Z][a-z]+na \(", b) and "Schmidt" not in b
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", b)
    assert cards[0].replace(" ", "") == cards[1] != "4539148803436467"
    assert re.fullmatch(r"key = [0-9a-f]{40}", c) and c != texts[2]
    assert [got[i].text for i in (3, 4, 5)] == texts[3:6]
    hosts = [got[i].text for i in range(6, 406)]
    assert len(set(hosts)) == 400 and not set(hosts) & set(texts)


def test_surrogates_of_names_and_phones(spark):
    texts = ["Mr John Smith met Mrs. Anna van Berg-Lund. Smith smiled; Berg did not, and John left. Blacksmith Smithson stayed.",
             "Mr. Smith and Mr Smith", "Call +33 1 42 68 53 00, +442079460958 or +44 20 7946 0958.", "5551234567", "020 7946 0958",
             "On 01.02.2024 at 1700000000 we had 0.5551234567 of 12345678901."]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(_docs(spark, texts), "secret").collect()}
    name = r"([A-Z][a-z]+n)"
    hit = re.fullmatch(rf"Mr {name} {name} met Mrs\. ([A-Z]\w+na) van ([A-Z]\w+na)-([A-Z]\w+na)\. (\w+) smiled; (\w+) did not, "
                       r"and (\w+) left\. Blacksmith Smithson stayed\.", got[0].text)
    john, smith, anna, berg, lund, *later = hit.groups()
    assert later == [smith, berg, john] and not {john, smith, anna, berg, lund} & {"John", "Smith", "Anna", "Berg", "Lund"}
    assert got[1].text == f"Mr. {smith} and Mr {smith}" and got[0].n_replaced == 8
    french, plain, spaced = re.fullmatch(r"Call (\+33 \d \d\d \d\d \d\d \d\d), (\+44\d{10}) or (\+44 \d\d \d{4} \d{4})\.", got[2].text).groups()
    assert french != "+33 1 42 68 53 00" and plain == spaced.replace(" ", "") != "+442079460958"
    assert re.fullmatch(r"\d{10}", got[3].text) and got[3].text != texts[3]
    assert re.fullmatch(r"\d{3} \d{4} \d{4}", got[4].text) and got[4].text != texts[4] and got[5].text == texts[5]


def test_mixing(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    mixed = mixing.mix(docs, labels)
    total, good, least = mixed.agg(F.sum("n_tokens"), F.sum(F.expr("n_tokens * rate * posterior[0]")), F.min("rate")).first()
    assert least >= 0 and good / total == pytest.approx(mixing.TARGETS["good"], abs=0.03) and mixed.count() == docs.count()
    odd = mixing.mix(_docs(spark, [None, "", "a text"]), labels.limit(0)).collect()
    assert len(odd) == 3 and all(r.rate >= 0 for r in odd)
    assert mixing.mix(_docs(spark, []), labels.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", None, "x\r\n\r\nWARC/1.1\r\n\r\ny", "<p>a</p>", "", "é漢" * 50_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.com/{i} x", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/w")
    got = warc.transactions(warc.read_records(spark, f"{tmp_path}/w")).collect()
    assert len(got) == len(html)
    for r in got:
        page = int(re.search(r"page_id: (\d+)", bytes(r.metadata.content).decode())[1])
        body = (html[page] or "").encode()
        assert r.response.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.response.type == ("revisit" if page in (3, 4, 6) else "response") and r.request is not None
        assert bytes(r.response.content).partition(b"\r\n\r\n")[2] == (b"" if page in (3, 6) else body)


def test_archives_keep_every_row(spark, tmp_path):
    rows = [(1, "http://example.com/b", "x")] * 5 + [(1, "http://example.com/a", "x"), (-2, None, "x"), (2, None, "y"), (3, None, "y")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4), f"{tmp_path}/w")
    records = warc.read_records(spark, f"{tmp_path}/w")
    assert records.count() == records.select("record_id").distinct().count() == 3 * len(rows)
    digest = {h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode() for h in "xy"}
    got = sorted((r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to)
                 for r in warc.captured_pages(records).collect())
    assert got == [(-2, digest["x"], 1, "response", None)] + [(1, digest["x"], 1, "revisit", -2)] * 6 + [
        (2, digest["y"], 1, "response", None), (3, digest["y"], 1, "revisit", 2)]


def test_archives_shuffle_each_html_once(spark, capsys):
    warc._placed(spark.createDataFrame([(1, None, "x"), (2, None, "x")], "page_id long, url string, html string")).explain("formatted")
    steps = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", capsys.readouterr().out, re.M)
    assert len(steps) == 2 and sum("page_id" in s for s in steps) == 1


def test_a_damaged_payload_is_seen(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://example.com", "whole page"), (2, None, "whole page")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/w")
    (tmp_path / "damaged").mkdir()
    for i, file in enumerate((tmp_path / "w").glob("part-*")):
        (tmp_path / "damaged" / f"{i}.warc").write_bytes(gzip.decompress(file.read_bytes()).replace(b"whole page", b"whale page"))
    got = warc.captured_pages(warc.read_records(spark, f"{tmp_path}/damaged")).collect()
    want = base64.b32encode(hashlib.sha1(b"whale page").digest()).decode()
    assert sorted((r.page_id, r.payload_digest, r.record_type) for r in got) == [(1, want, "response"), (2, want, "revisit")]


def test_repeated_rows_lose_a_line_once(spark):
    line = "This line stands in very many documents"
    docs = spark.createDataFrame([(i, f"{line}\nown {i}") for i in (1, 1, 2, 3)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_dropped) for r in line_dedup.keep_bitmaps(docs).collect()) == [(1, 1), (1, 1), (2, 1), (3, 0)]
