"""Extraction from small made-up page layouts whose articles are known."""

from __future__ import annotations

import pytest

from tradeflow.llm.html_extraction import extract_pages, main_text

ARTICLE = """<!DOCTYPE html><html><head><title>No {n}</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
<body class="with-sidebar"><header><p>no</p></header><nav><ul><li><a href="/a>b">no {n}</a></ul></nav><div id="cookieNotice">no</div>
<article class="post"><header><h1>Title&nbsp;{n}</h1></header><p>One <b>bold</b>ly &lt;told&gt;<br>tale &amp; more
<p>Two<!-- no --> <a href="x">link</a>.</p><div class="ad">no</div><form><p>no</p><input value="no"></form>
<ul><li>three<li>four</ul><section class="comments"><article><p>no</p></article></section></article>
<aside>no</aside><footer>no {n}</footer>"""
EXPECTED = "Title {n}\nOne boldly <told> tale & more\nTwo link.\nthree\nfour"

# No element says which part is the article; the slots' texts do.
PLAIN = """<body><div class="top"><a href="/">home {n}</a> <a href="/x">all</a></div><div class="box">The same words on every page.</div>
<div class="text"><p>Story {n} begins.</p><p>It ends.</p></div><div class="end">The same end.</div></body>"""
PLAIN_EXPECTED = "Story {n} begins.\nIt ends."


def test_layouts_per_host(spark):
    rows = [(i, f"https://a.example:8080/{i}", ARTICLE.format(n=i), "clash") for i in range(6)]
    rows += [(100 + i, f"http://u@B.example?{i}", PLAIN.format(n=i), "clash") for i in range(6)]
    rows += [(200, None, None, "x"), (201, "https://a.example/", "", "x"), (202, "https://c.example", "just text", "x")]
    rows += [(203, "https://a.example/", "<p>other <b>layout", "x"), (203, "https://a.example/", "<p>other <b>layout", "x")]
    found = sorted((r.id, r.text) for r in extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect())
    expected = [(i, EXPECTED.format(n=i)) for i in range(6)] + [(100 + i, PLAIN_EXPECTED.format(n=i)) for i in range(6)]
    assert found == expected + [(200, ""), (201, ""), (202, "just text"), (203, "other layout"), (203, "other layout")]


def test_text_outside_the_template_stays(spark):
    numbered = '<body><nav>no</nav><article class="post-{n}"><header class="entry-header"><h1>Title {n}</h1></header><p>Body {n}</p></article>'
    named = '<body><div class="top">Top {n}</div><div class="page-{n}x"><p>Body {n}</p></div><div class="end">The same end.</div>'
    repeated = '<body><div class="top">Top {n}</div><div class="end">The same end.</div>' + '<section class="part">Part {n}</section>'
    other = '<body><div class="top">Top</div><div class="story">A rare layout</div><div class="end">The same end.</div>'
    rows = [(i, f"https://a.example/{i}", numbered.format(n=i)) for i in range(6)]
    rows += [(10 + i, f"https://b.example/{i}", named.format(n=i)) for i in range(6)]
    rows += [(20 + i, f"https://c.example/{i}", repeated.format(n=i) + '<section class="part">More</section>' * i) for i in range(6)]
    rows += [(30, "https://c.example/", other)]
    found = {r.id: r.text for r in extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: f"Title {i}\nBody {i}" for i in range(6)} | {10 + i: f"Top {i}\nBody {i}" for i in range(6)}
    expected |= {20 + i: "\n".join([f"Top {i}", f"Part {i}"] + ["More"] * i) for i in range(6)}
    assert found == expected | {30: "Top\nA rare layout"}


def extracted(spark, layouts, pages=6):
    """Texts by layout number of hosts with one made-up layout each."""
    rows = [(100 * k + i, f"https://{k}.example/{i}", layout.format(n=i)) for k, layout in enumerate(layouts) for i in range(pages)]
    found = extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {(r.id // 100, r.id % 100): r.text for r in found}


BODY = "<p>Story {n} begins with many words of its own.</p><p>And it ends after {n} more.</p>"
BODY_TEXT = "Story {n} begins with many words of its own.\nAnd it ends after {n} more."


@pytest.mark.parametrize("pages", [1, 6])
def test_names_and_forms_around_whole_pages_keep_their_text(spark, pages):
    named = ["content with-sidebar", "search-results-page", "share-price", "sidebar", "comment-42", "adventure"]
    layouts = [f'<body><nav>no</nav><div class="{name}">{BODY}</div><footer>no</footer>' for name in named]
    layouts += [f'<body><form id="f{{n}}"><nav>no</nav>{wrap}<div class="ad-slot">no</div></form><footer>no</footer>' for wrap in (BODY, f"<article>{BODY}</article>")]
    expected = {(k, i): BODY_TEXT.format(n=i) for k in range(len(layouts)) for i in range(pages)}
    assert extracted(spark, layouts, pages) == expected


def test_long_comments_and_notices_stay_out(spark):
    comments = f'<body><article>{BODY}</article><div class="comments">{"<p>I, {n}, disagree.</p>" * 9}</div><div id="cookieNotice">{"We like them. " * 40}</div>'
    assert extracted(spark, [comments]) == {(0, i): BODY_TEXT.format(n=i) for i in range(6)}


def test_template_decides_where_names_say_nothing(spark):
    found = extracted(spark, [PLAIN])
    for i in range(6):
        assert found[0, i] == PLAIN_EXPECTED.format(n=i) != main_text(PLAIN.format(n=i))


def test_empty_table(spark):
    assert extract_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize("html", ["<", "<p", "a < b", "</div>text", "<div class='x>text", "<script>", "x" * 500_000, "<b>" * 20_000 + "y"])
def test_broken_markup_does_not_fail(html):
    assert isinstance(main_text(html), str)
