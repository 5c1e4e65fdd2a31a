"""Extracts the main text of web pages by a minimum cut.

A page is cut into text blocks, neighbouring blocks of one parent with the same signs forming one node. A
node's signs (its containers' tags and names, links, length, punctuation) give the costs of calling it
boilerplate or content; these are its capacities to the two terminals. Nodes next to each other and nodes of
one parent are joined by edges whose capacity is the cost of labelling them differently. The minimum cut is
the labelling of least total cost.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, deque
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartta.llm.common import annotate, read

# Elements whose content is never page text, to their end tag or the end of the page.
_SILENT = frozenset("script style title textarea select noscript template svg math iframe object button".split())
_OPENING = re.compile(r"<(?:(!--)|[!?]|(/?)([a-z][a-z0-9:-]*)|/)", re.I)
_MARKS = re.compile(r"[>\"']")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_MAIN = frozenset("article main".split())
_WHOLE = _MAIN | {"body", "html"}  # their names describe the page
_ASIDE = frozenset("nav footer aside dialog menu".split())
# Words in an element's class, id or role that name a part of a page around its article.
_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer discussion disqus footer gdpr legal login menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar "
    "widget widgets".split())
_TOP_NAMES = frozenset("header masthead".split())  # of a page, but not of an article
_TALK = frozenset("comment comments discussion disqus replies reply".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

# What speaks for a text however short it is. It outweighs all edges of a node, so only a sign against a text can drop it.
PLAIN = 1.5
IN_MAIN, BESIDE_MAIN, AROUND, LINKED = 8.0, 11.0, 15.0, 7.0  # costs of going against a sign
# A container with more than this share of the page's text is no part around it, whatever its name; a discussion
# may well be longer than its article.
MOST, MOST_TALK = 0.5, 0.9
SAME_PARENT, NEXT = 0.5, 0.25  # costs of labelling related nodes differently


def _tag_ends(page: str) -> tuple[list[int], list[int]]:
    """All places of >, " and ', and where a tag ends whose next such place it is: at a > outside quotes, or -1.

    A quote that is never closed is an ordinary character. One pass from the end serves all tags of the page.
    """
    places = [m.start() for m in _MARKS.finditer(page)]
    ends, following = [-1] * (len(places) + 1), {}
    for i in range(len(places) - 1, -1, -1):
        mark = page[places[i]]
        ends[i] = places[i] if mark == ">" else ends[following.get(mark, i) + 1]
        following[mark] = i
    return places, ends


def _tags(page: str):
    """Tags, comments and silent elements as (start, end, slash, name, attributes); the name is empty for the last two."""
    places, ends = _tag_ends(page)
    at = 0
    while opening := _OPENING.search(page, at):
        start, at = opening.span()
        if opening[1]:
            end = page.find("-->", at)
            end = len(page) if end < 0 else end + 3
            yield start, end, "", "", ""
        elif not opening[3]:
            i = bisect_left(places, at)
            while i < len(places) and page[places[i]] != ">":
                i += 1
            if i == len(places):
                return  # no tag can end any more
            end = places[i] + 1
            yield start, end, "", "", ""
        else:
            end = ends[bisect_left(places, at)] + 1
            if not end:
                continue
            name = opening[3].lower()
            if name in _SILENT and not opening[2]:
                last = re.compile(rf"</{name}\s*>", re.I).search(page, end)
                end = last.end() if last else len(page)
                yield start, end, "", "", ""
            else:
                yield start, end, opening[2], name, page[at:end - 1]
        at = end


def blocks(page: str) -> list[tuple[str, int, bool, bool, float]]:
    """Text blocks in page order: (text, parent, in an article, in a part around it, share of linked text).

    Forms and the names of containers tell parts around an article only if they hold little of the page's text:
    whole pages stand in one form, and names like "has-sidebar" describe the page.
    """
    outer, most = [0], [0.0]  # of each element: the one around it; the share of text up to which its sign counts
    found = list(_blocks(page, outer, most))
    size = [0.0] * len(outer)
    for text, _, _, _, linked, number in found:
        size[number] += len(text) * (1 - linked)
    for number in range(len(outer) - 1, 0, -1):
        size[outer[number]] += size[number]
    signed = [False] * len(outer)
    for number in range(1, len(outer)):
        signed[number] = signed[outer[number]] or most[number] > 0 and size[number] <= most[number] * size[0]
    return [(text, parent, main, around or signed[number], linked) for text, parent, main, around, linked, number in found]


def _blocks(page: str, outer: list[int], most: list[float]):
    """Text blocks with the number of the element they stand in; adds every element to ``outer`` and ``most``."""
    # Number, tag, in an article, in a part around it, depth of the nearest element that is not inline.
    stack = [(0, "", False, False, 0)]
    open_tags: Counter[str] = Counter()
    at = 0
    pieces: list[tuple[str, bool]] = []

    def flush():
        text = " ".join("".join(p for p, _ in pieces).split())
        linked = sum(len(p.strip()) for p, link in pieces if link)
        pieces.clear()
        if text:
            depth = stack[-1][4]
            number, _, main, around, _ = stack[depth]
            parent = stack[depth - 1][0] if stack[depth][1] in _CLOSES_ITSELF or stack[depth][1][:1] == "h" else number
            return [(text, parent, main, around or stack[-1][3], min(1.0, linked / len(text)), stack[-1][0])]
        return []

    def close(depth):
        while len(stack) > depth:
            open_tags[stack.pop()[1]] -= 1

    for start, end, slash, name, attributes in _tags(page):
        if start > at:
            pieces.append((unescape(page[at:start]), open_tags["a"] > 0))
        at = end
        if not name:
            continue
        if name not in _INLINE:
            yield from flush()
        elif name == "br":
            pieces.append((" ", False))
        if slash:
            if open_tags[name]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == name))
        elif name not in _VOID and not attributes.endswith("/"):
            if name in _CLOSES_ITSELF and open_tags[name]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][1] == name:
                        close(i)
                        break
                    if stack[i][1] not in _INLINE and stack[i][1] not in _CLOSES_ITSELF:
                        break
            _, _, main, around, home = stack[-1]
            words = {w for m in _NAMED.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
            around = around or name in _ASIDE or bool(_HIDDEN.search(attributes)) or not main and name == "header"
            if name in _WHOLE or not (name == "form" or words & _NAMES or not main and words & _TOP_NAMES):
                share = 0.0
            else:
                share = MOST_TALK if words & _TALK else MOST
            if name not in _INLINE or len(stack) == 1:
                home = len(stack)
            stack.append((len(outer), name, main or name in _MAIN, around, home))
            open_tags[name] += 1
            outer.append(stack[-2][0])
            most.append(share)
    if at < len(page):
        pieces.append((unescape(page[at:]), open_tags["a"] > 0))
    yield from flush()


def _costs(texts: list[str], main: bool, around: bool, linked: float, has_main: bool) -> tuple[float, float]:
    """Costs of calling a node boilerplate and of calling it content."""
    words = sum(t.count(" ") + 1 for t in texts)
    sentences = sum(t[-1] in ".!?…:;\"'”»" for t in texts) / len(texts)
    keep = PLAIN + 0.5 * math.log1p(words) + sentences + IN_MAIN * main
    drop = LINKED * linked + AROUND * around + BESIDE_MAIN * (has_main and not main)
    return keep, drop


def min_cut(costs: list[tuple[float, float]], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels of least total cost: True for nodes on the source's side.

    ``costs`` are each node's capacities from the source and to the sink, ``edges`` join nodes both ways.
    """
    n = len(costs)
    source, sink = n, n + 1
    free: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, (keep, drop) in enumerate(costs):
        both = min(keep, drop)  # flows straight through
        free[source][i], free[i][source] = keep - both, 0.0
        free[i][sink], free[sink][i] = drop - both, 0.0
    for (i, j), c in edges.items():
        free[i][j] = free[j][i] = c
    while True:
        # Shortest ways lead from level to level; all of them are filled before levels are counted anew.
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, c in free[i].items():
                if c > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return [i in level for i in range(n)]
        untried = {i: list(free[i]) for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                steps = list(zip(path, path[1:]))
                flow = min(free[a][b] for a, b in steps)
                for a, b in steps:
                    free[a][b] -= flow
                    free[b][a] += flow
                del path[1 + next(k for k, (a, b) in enumerate(steps) if free[a][b] <= 1e-9):]
                continue
            while untried[i]:
                j = untried[i][-1]
                if free[i][j] > 1e-9 and level.get(j) == level[i] + 1:
                    path.append(j)
                    break
                untried[i].pop()
            else:
                path.pop()
                if path:
                    untried[path[-1]].pop()


def main_text(page: str | None) -> str:
    """The page's main text, one line per block; empty if it has none."""
    nodes: list[tuple[tuple, list[str], list[float]]] = []
    for text, parent, main, around, linked in blocks(page or ""):
        signs = (parent, main, around, linked > 0.5)
        if not nodes or nodes[-1][0] != signs:
            nodes.append((signs, [], []))
        nodes[-1][1].append(text)
        nodes[-1][2].append(linked * len(text))
    has_main = any(signs[1] and not signs[2] for signs, *_ in nodes)
    costs = [_costs(texts, signs[1], signs[2], sum(linked) / sum(map(len, texts)), has_main)
             for signs, texts, linked in nodes]
    edges, last = {}, {}
    for i, (signs, *_) in enumerate(nodes):
        if i:
            edges[i - 1, i] = NEXT
        if signs[0] in last:
            edges[last[signs[0]], i] = SAME_PARENT
        last[signs[0]] = i
    return "\n".join(t for (_, texts, _), kept in zip(nodes, min_cut(costs, edges)) if kept for t in texts)


def extract(pages: DataFrame, leave_out=()) -> DataFrame:
    """``pages`` with the main text of column html as text; a null or empty page has an empty one.

    Input columns named text are replaced.
    """
    return annotate(pages, "html", "text string", lambda pages: [
        [main_text(p.decode("utf-8", "replace") if p else None) for p in pages.to_pylist()]], leave_out)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    found = extract(read(spark, base_dir, "pages").select("page_id", "url", "html"), leave_out=("html",))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
