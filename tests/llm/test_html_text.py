"""Main text of small pages, with and without a marked article."""

from __future__ import annotations

import random
from functools import lru_cache

from staymetrics.llm.html_text import main_lines, main_texts, page_blocks, shared_lines

MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/x">x</a></ul></nav><!-- ad --><div class="ad">Buy</div>
<article><h1>A &amp; B</h1><p><b>One<br>two<br><p>Three &#8212;  &lt;four&gt;&nbsp;five<p class="share">Share it
<form><p>Mail</form><ul><li>item<li>next</ul><section id="comments"><p>First!</p></section><p>end &am"""


def test_marked_article():
    marked, blocks = page_blocks(MARKED)
    assert marked
    assert blocks == ["A & B", "One two", "Three — <four> five", "item", "next", "end &am"]


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))

        @lru_cache(None)
        def best(i, j, a=tuple(a), b=tuple(b)):
            if i == len(a) or j == len(b):
                return 0
            return max(best(i + 1, j), best(i, j + 1), (a[i] == b[j]) and 1 + best(i + 1, j + 1))

        shared = sorted(shared_lines(a, b))
        rest = iter(b)
        assert len(shared) == best(0, 0) and all(a[i] in rest for i in shared)


def test_unmarked_pages_lose_the_lines_of_their_neighbour(spark):
    page = "<body><div>Home</div><div>About us</div><div>{}</div><div>Copyright</div></body>"
    rows = [(i, f"http://h{i % 3}.example/a/{i:03d}", page.format(f"story {i}")) for i in range(90)]
    rows += [(100, "http://alone.example/", page.format("only")), (101, None, None), (102, "http://[bad", ""), (103, "http://h0.example/z", MARKED)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_texts(df.withColumn("text", df.url)).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"story {i}" for i in range(90))
    assert got[100] == "Home\n\nAbout us\n\nonly\n\nCopyright"
    assert got[101] == got[102] == "" and got[103].startswith("A & B\n\nOne two")
    assert main_texts(df.limit(0)).count() == 0


def test_marked_pages_are_compared_with_their_neighbour_too(spark):
    page = "<body><article><p>Most read</p><p>Old story</p></article><article><h1>{}</h1><p>Said before.</p></article></body>"
    rows = [(i, f"http://h.example/a/{i:03d}", page.format(f"A long title of story {i}")) for i in range(40)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"A long title of story {i}\n\nSaid before." for i in range(40)}


def test_copies_keep_their_article(spark):
    page = "<body><div>Home</div><div>{}</div><div>Copyright</div></body>"
    story, other = "one sentence of the story " * 9, "something else entirely " * 9
    texts = [story, story, story + "again", other]
    rows = [(i, f"http://h.example/a/{i}", page.format(text)) for i, text in enumerate(texts)]
    rows += [(9, "http://copies.example/1", page.format(story)), (10, "http://copies.example/2", page.format(story))]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == [text.strip() for text in texts]
    assert got[9] == got[10] == f"Home\n\n{story.strip()}\n\nCopyright"


def test_unmarked_parts_keep_sentences_that_other_pages_have_too(spark):
    page = "<body><div><p>Home</p><p>About us</p></div><div><p>Site</p><p>{0}</p><p>Title {1}</p><p>Said before.</p><p>End of {1}.</p></div>Copyright</body>"
    rows = [(i, f"http://h.example/a/{i:03d}", page.format(f"Series {i // 2}", i)) for i in range(1, 41)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Series {i // 2}\n\nTitle {i}\n\nSaid before.\n\nEnd of {i}." for i in range(2, 40))


def test_an_article_stays_whole_if_no_article_has_own_lines():
    assert main_lines([0, 1, 1], [0, 2, 2], ["own", "one", "two"], [{1, 2}]) == ["one", "two"]


def test_boxes_of_the_site_go_inside_articles_too(spark):
    box = "<div><p>Join our club</p><p>It is free</p></div>"
    page = "<body><article><div><h1>Same title</h1><p>By Ann</p></div><p>{}</p>" + box + "<div>Said before.</div><p>The end</p></article></body>"
    rows = [(i, f"http://h.example/a/{i:03d}", page.format(f"A long story with the number {i}. " * 9)) for i in range(40)]
    rows.append((40, "http://alone.example/", page.format("only")))
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[40] == "Same title\n\nBy Ann\n\nonly\n\nJoin our club\n\nIt is free\n\nSaid before.\n\nThe end"
    for i in range(40):
        story = " ".join([f"A long story with the number {i}."] * 9)
        assert got[i] == f"Same title\n\nBy Ann\n\n{story}\n\nSaid before.\n\nThe end"
