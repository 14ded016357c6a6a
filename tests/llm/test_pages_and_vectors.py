"""Main text, URL rules and top-k search on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewatch.llm import main_text, top_k, url_filter
from casewatch.sources.workspace import job_dir

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>First<b> part</b>
 of it.<p>x &lt; y<br>z<!-- no --><div class="ad">Buy</div><aside>See also</aside><p>End</p>
<section id="comments"><p>Nice text, thank you very much for all of this!</p></section></article>
<form>Name <input></form><footer>&copy; us</footer></body></html>"""


def test_article_text_without_what_surrounds_it():
    assert main_text.main_text(PAGE) == "A & B\nFirst part of it.\nx < y z\nEnd"


def test_pages_without_an_article_element_keep_the_densest_lines():
    body = "".join(f"<p>Paragraph {i} tells a little more about the thing.</p>" for i in range(5))
    page = f"<ul><li><a href=x>One</a><li><a href=y>Two</a></ul><div>{body}</div><div class='footer'>Imprint</div>"
    assert main_text.main_text(page).count("\n") == 4
    assert main_text.main_text(page).startswith("Paragraph 0")


def test_an_insertion_does_not_end_an_article_without_an_element():
    long = [f"<p>Paragraph {i} tells a little more about the thing than the last.</p>" for i in range(6)]
    links = "<ul>" + "<li><a href=x>A related page with quite a long title</a>" * 4 + "</ul>"
    short = "<p>No.</p><p>Yes!</p><p>Why?</p><p>So.</p>"
    kept = main_text.main_text(f"{links}<div>{long[0]}{long[1]}{links}{long[2]}{short}{long[3]}<aside>Buy</aside>{links}{long[4]}{long[5]}</div>{links}")
    assert [line.split(" tells")[0] for line in kept.split("\n")] == [
        "Paragraph 0", "Paragraph 1", "Paragraph 2", "No.", "Yes!", "Why?", "So.", "Paragraph 3", "Paragraph 4", "Paragraph 5"
    ]


def test_odd_pages():
    for page, text in [(None, ""), ("", ""), ("<", "<"), ("<p", ""), ("plain", "plain"), ("<script>x", ""), ("<article><p>a<p>b", "a\nb")]:
        assert main_text.main_text(page) == text


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'div class="layout-with-sidebar"', 'div class="page-widget"', 'section class="promo"'])
def test_an_article_is_found_inside_any_wrapper(wrapper):
    name = wrapper.split()[0]
    article = "<article><h1>Title</h1><p>Text of it.</p><div class=share>Share</div></article>"
    page = f"<nav>Menu</nav><{wrapper}>{article}<p>Password</p></{name}><footer>End</footer>"
    assert main_text.main_text(page) == "Title\nText of it."
    other = "<section id=comments><article><p>Nice!</p></article></section><aside><article>More</article></aside>"
    assert main_text.main_text(page + other) == "Title\nText of it."
    if "with" not in wrapper:
        assert main_text.main_text(f"{page}<article>Main one</article>") == "Main one"


def test_names_of_inline_elements_do_not_tear_sentences():
    page = '<article><p>The <span class="share-price">12 euro</span> price rose.<span class="ad">Buy</span></p><section class="related-work">Others did it.</section></article>'
    assert main_text.main_text(page) == "The 12 euro price rose.\nOthers did it."


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"), ("com", "/de/", "block"), (None, "/", "block")]
URLS = [None, "", "no scheme", "http://", "HTTP://Example.ORG/es/1?q#f", "x://a.example.org/es/xy", "x://notexample.org/es/", "x://b.com/de/", "x://com/de",
        "x://b.com?/de/", "x://example.org", "x://example.org:80/es/", "a://b://c.org/", "x://É.ORG/\n/es/"]


def test_longest_rule_decides(spark):
    rng = random.Random(1)
    urls = URLS + [f"h://{rng.choice(['a.', '', 'b.a.'])}{rng.choice(['example.org', 'x.com', 'org'])}/{rng.choice(['es/', 'de/', 'es/x'])}{i}" for i in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("verdict", F.lit(3))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: r for r in url_filter.judge(pages, rules, job_dir(spark, "test")).collect()}
    for i, url in enumerate(urls):
        host, path = found[i].host, found[i].path
        if not url or "://" not in url:
            assert (host, path) == ("", "")
        fits = [(len(h + p), v, h + p) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, verdict, rule = max(fits, default=(0, "allow", None))
        assert (found[i].rule, found[i].verdict) == (rule, verdict), url
    assert (found[4].host, found[4].path) == ("example.org", "/es/1")


def test_cascade_tells_listed_keys_from_all_others(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("key % 40 = 7")
    levels = url_filter.cascade(listed, keys, 20_000, job_dir(spark, "test"))
    assert len(levels) > 1
    assert keys.where(url_filter.is_listed(F.col("key"), levels) != (F.col("key") % 40 == 7)).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"SHARD_ROWS": 150, "SCORES": 500, "BLOCK_NUMBERS": 100}])
def test_best_matches_equal_brute_force(spark, sizes, monkeypatch):
    for name, size in sizes.items():
        monkeypatch.setattr(top_k, name, size)
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(600, 6)).round(1)
    rows[50:80] = rows[50]  # ties
    rows[90] = 0
    table = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [(1000, None), (1010, [1.0, None] * 3), (1020, [float("nan")] * 6), (1030, [float("inf")] * 6), (None, rows[0].tolist()), (1040, [1.0])]
    vectors = spark.createDataFrame(table + odd + table[:3], "vec_id long, embedding array<float>").select(
        "vec_id", top_k.as_integers(F.col("embedding")).alias("x")
    )
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_k(vectors.where("vec_id % 10 = 0"), vectors, job_dir(spark, "test"), 5).collect()}
    whole = np.floor(256 * rows.astype(np.float32).astype(float)).astype(int)
    expected = {}
    for q in range(0, 600, 10):
        score = whole @ whole[q]
        others = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        expected |= {(q, n + 1): (i, score[i]) for n, i in enumerate(others)}
    assert found == expected


def test_reading_stops_early_where_few_vectors_stand_out():
    rng = np.random.default_rng(5)
    rows = rng.integers(-5, 5, (4000, 8)).astype(float)
    rows[:9] *= 40
    shard = top_k.Shard(np.arange(4000), rows)
    queries = rows[:9]
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    reached = np.sort(queries @ rows.T)[:, -3]
    assert shard.depths(up, down, reached).max() < 20
    found = [np.concatenate(c) for c in zip(*shard.top(queries, np.full(9, -1), 3, np.full(9, -np.inf)))]
    best = top_k._best(*found, 3)
    assert [i.tolist() for i in best[1].reshape(9, 3)] == [np.lexsort((np.arange(4000), -q))[:3].tolist() for q in queries @ rows.T]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, x array<bigint>")
    assert top_k.top_k(none, none, job_dir(spark, "test")).count() == 0
