"""Exact vector search against brute force, and main text of made-up pages."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import html_text, vector_search
from shopstream.llm.html_text import main_text


@pytest.mark.parametrize("scale", [500, 2**27])
def test_best_vectors_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(8, 40))
    values = (scale * (centres[rng.integers(0, 8, 500)] + 0.3 * rng.normal(size=(500, 40)))).astype(int)
    values[100:120] = values[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, [1, 2]), (901, [3, 4]), (902, None), (None, [1, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.exact_top_k(vectors, vectors.where("vec_id % 10 = 0"), k=10).collect()
    expected = []
    for q in range(0, 500, 10):
        scores = values @ values[q]
        best = sorted((i for i in range(500) if i != q), key=lambda i: (-scores[i], i))[:10]
        expected += [(q, r, i, int(scores[i])) for r, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted([*expected, (900, 1, 901, 11)])
    assert vector_search.exact_top_k(vectors.limit(0), vectors, 3).count() == 0


def test_vectors_with_missing_or_endless_components_are_unusable(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf"), 0.0],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(vector_search.usable(F.col("v"))).collect()] == [True, False, False, False, False]


LONG = "A paragraph of the article that goes on for quite a while, as paragraphs of articles do."
PAGES = {
    None: "",
    "": "",
    "just words": "just words",
    "<html><head><title>T</title><style>p{}</style><script>var a='</p>'</script></head><body><nav><a>x</a></nav>"
    f"<div class='ad'>Buy now, {LONG}</div><article><h1>Caf&eacute; &amp;\n bar</h1><p><b>{LONG}<br><p>Short.</p>"
    "<aside>note</aside><section id='comments'><p>First!</p></section></article><footer>&copy; me</footer>": f"Café & bar\n\n{LONG}\n\nShort.",
    "<div id=top><a href=/>Home</a> <a href=/a>About</a> <a href=/b>More</a></div>"
    f"<div id=text><p>{LONG}</p><p>{LONG}</p><p>End.</p></div><div><a>1</a><a>2</a><a>3</a></div>": f"{LONG}\n\n{LONG}\n\nEnd.",
    f"<main><div class='adventure header-image'>{LONG}</div><form>Name <input></form><ul><li>one<li>two</ul></main>": "one\n\ntwo",
    f"<article><p>unclosed <i>words &#x41;&lt;b&gt; <table><tr><td>a<td>b<tr><td>c</table><!-- no --> {LONG}": f"unclosed words A<b>\n\na b\n\nc\n\n{LONG}",
}


def test_main_text_of_pages(spark):
    df = spark.createDataFrame([(k,) for k in PAGES], "html string")
    for row in df.select("html", html_text.extract_text(F.col("html")).alias("text")).collect():
        assert row.text == PAGES[row.html], row.html


PARAGRAPHS = f"<p>{LONG}</p><ul><li>one</li><li>two</li></ul><p>{LONG}</p><blockquote>Hm.</blockquote><section><p>{LONG}</p></section>"
WHOLE = f"{LONG}\n\none\n\ntwo\n\n{LONG}\n\nHm.\n\n{LONG}"
MENU = "<div id=top><a href=/>Home</a> <a href=/a>About</a></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"{MENU}<div id=content>{PARAGRAPHS}</div><div><a>1</a><a>2</a></div>",
        f"<body>{MENU}{PARAGRAPHS}<div><a>1</a><a>2</a></div></body>",
        f"{MENU}<div id=content>{PARAGRAPHS}</div><div id=more><article><a>Next</a> {LONG}</article><article>Other</article></div>",
    ],
)
def test_short_blocks_of_an_article_without_landmark_are_kept(page):
    assert html_text.main_text(page) == WHOLE


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='content has-sidebar'>{PARAGRAPHS}</div><div class=sidebar><p>{LONG}</p></div>",
        f"<div class='content has-sidebar'><article>{PARAGRAPHS}</article></div>",
        f"<article class='post category-social'>{PARAGRAPHS}</article>",
        f"<article class='post social'>{PARAGRAPHS}</article><div class='related-posts'><article>{LONG}</article></div>",
        f"<div class='sidebar'><main>{PARAGRAPHS}</main></div>",
        f"<div class='widget'>{PARAGRAPHS}</div><div class='comment-list'><p>First!</p><p>Second!</p></div>",
        f"<article>{PARAGRAPHS}<div class='site-comments'><p>{LONG}</p><p>{LONG * 9}</p></div></article>",
    ],
)
def test_class_names_never_exclude_the_article(page):
    assert html_text.main_text(page) == WHOLE


def test_long_page_is_kept_whole():
    blocks = [f"{i} {LONG}" for i in range(20_000)]
    page = "<body><article>" + "".join(f"<p>{b}</p>" for b in blocks)
    assert html_text.main_text(page) == "\n\n".join(blocks)


# Made-up pages: the article must come out whole, the rest not at all.
ARTICLE = "<h1>A headline</h1>" + "".join(f"<p>Sentence {i} of the article, with some more words.</p>" for i in range(8))
TEXT = "\n\n".join(["A headline", *(f"Sentence {i} of the article, with some more words." for i in range(8))])


@pytest.mark.parametrize("page", [
    f"<body><form id='page'><div id='content'>{ARTICLE}</div></form></body>",
    f"<nav><ul><li><a href='x'>Menu</a></ul><main>{ARTICLE}</main>",
    f"<nav><a href='x'>Menu</a><div>{ARTICLE}</div>",
    f"<form action='find'>Search here</form><article>{ARTICLE}</article>",
    f"<header>Site</header><article><header>{ARTICLE.replace('<p>', '</header><p>', 1)}</article>",
    f"<article>{ARTICLE}<p class='advert'>Buy</p><p class='cookie-notice'>Cookies</p><ol class='commentlist'><li>Nice</ol></article>",
])
def test_the_article_comes_out_whole(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("piece", ["<a ", "<!--x>", "<![x>", "<div></nav>", "<article>", "<a href='"])
def test_time_grows_with_the_length_of_malformed_pages(piece):
    def seconds(times):
        start = time.process_time()
        main_text(piece * times)
        return time.process_time() - start

    assert seconds(80_000) < 8 * seconds(20_000) + 0.5
