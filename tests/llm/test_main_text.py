"""Short, long and broken pages keep their text and take time in proportion to their length. All pages are made up."""

from __future__ import annotations

import time

import pytest

from kartta.llm.main_text import main_text


@pytest.mark.parametrize("page,text", [
    ("<p>Hello world</p>", "Hello world"),
    ("<div id=main><h1>Tea</h1><ul><li>Water</li><li>Leaves</li></ul><p>Boil it.</p></div>", "Tea\nWater\nLeaves\nBoil it."),
    ("<div class='legal'><h1>Terms</h1><p>Be kind.</p></div>", "Terms\nBe kind."),
    ("<nav><a href=a>Home</a></nav><p>Yes</p><footer>Imprint</footer>", "Yes"),
    ("<p>One</p><a href=x>Go</a><p>Two</p><a href=x>Go</a><p>Three</p>", "One\nTwo\nThree"),
    ("<p title='a > b'>Quoted</p><p title=it's>Open", "Quoted\nOpen"),
    ("<p>5 < 6 <!-- no <p>x</p> -->and more</p><script>a('</p>')</script >", "5 < 6 and more"),
])
def test_no_text_is_lost(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece,lines", [
    ("<a ", 0), ("<a>", 0), ("<a \"", 0), ("<script>", 0), ("<b>x", 1), ("<div>a", None), ("<p>Short text</p><a href=x>Link</a>", None),
    ("<div><p>Some text.</p><a href=x>Go</a></div><div class=ad>Buy</div>", None)])
def test_time_grows_with_length_only(piece, lines):
    seconds = []
    for size in (250_000, 1_000_000):
        count = size // len(piece)
        start = time.process_time()
        found = main_text(piece * count)
        seconds.append(time.process_time() - start)
        if lines is None:
            assert found.count("\n") == count - 1
    assert seconds[1] < 10 * max(seconds[0], 0.1)
