"""Page extraction, web archives and nearest neighbours on small odd rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from ledgerflow.llm import main_text, neighbours, warc
from ledgerflow.llm.labelled_pages import labelled_pages

PAGE = """<!DOCTYPE html><html><head><title>No &lt;title&gt;</title><style>p{}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul></nav><div class="ad">Buy this now.</div>
<article><h1>A   headline &amp; more</h1><p><b>First paragraph<br>of the text, with an unclosed tag.<p>The second one
is a little longer, so that it looks like text.</p><script>var x = "</p>";</script></article>
<div class="comments"><p>I read it twice and liked it.</p></div><form><p>Your address</p></form><footer>&copy; us</footer>"""


@pytest.fixture(scope="module")
def model():
    return main_text.fit(labelled_pages())


def test_article_without_its_surroundings(model):
    assert main_text.extract(PAGE, model) == ("A headline & more\n\nFirst paragraph of the text, with an unclosed tag.\n\n"
                                              "The second one is a little longer, so that it looks like text.")
    assert main_text.extract(None, model) == main_text.extract("", model) == ""


@pytest.mark.parametrize("html,text", [
    ("<p>Some text.</p><ul><li>First item of list</li><li>Second</li></ul>", "Some text.\n\nFirst item of list\n\nSecond"),
    ("<p>Some text.</p><dl><dt>Term</dt><dd>Its meaning</dd></dl>", "Some text.\n\nTerm\n\nIts meaning"),
    ("""<p class=x">Hello</p><p title="a>b" id='c>d'>there</p>""", "Hello\n\nthere")])
def test_short_articles_keep_lists_and_lose_markup(model, html, text):
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
    assert main_text.extract(f"<body>{menu}<article>{html}</article><footer>About us</footer>", model) == text


def test_most_pages_kept_apart_are_exact(model):
    pages = list(labelled_pages(200, seed=71))
    assert sum(main_text.extract(html, model) == text for html, text in pages) > 0.9 * len(pages)


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "https://a.example", "same é"), (2, None, "same é"), (3, "https://b.example/x", ""), (4, "u", None),
            (5, "https://c.example", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n")]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archive")
    back = warc.read_warc(spark, f"{tmp_path}/archive")
    got = {r.record_id: r for r in back.collect()}
    assert [got[f"<urn:page:{i}>"].record_type for i in range(1, 6)] == ["revisit", "response", "revisit", "response", "response"]
    assert got["<urn:page:1>"].refers_to == "<urn:page:2>" and got["<urn:page:1>"].payload_bytes == 7
    for number, _, html in rows:
        record, data = got[f"<urn:page:{number}>"], (html or "").encode()
        assert record.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert record.payload == ("" if record.record_type == "revisit" else html or "")
    chosen = back.filter("record_type = 'response' and target_uri like 'https://%'")
    assert "Filter" not in chosen._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert [r.record_id for r in chosen.collect()] == ["<urn:page:5>"]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6) * (1 + i % 4)]) for i in range(130)]
    rows += [(200 + i, rows[7][1]) for i in range(30)]  # equal vectors: ties
    odd = [(300, None), (320, [0.0] * 6), (340, [float("nan")] * 6), (360, [None] * 6), (380, [float("inf")] * 6)]
    got = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), k=5)
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    want = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [x for x in np.lexsort((ids, -scores)) if x != q][:5]
        want += [(int(ids[q]), place + 1, int(ids[x])) for place, x in enumerate(order)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got.collect()) == sorted(want)


def test_curves_are_added_until_most_neighbours_are_found(spark):
    # Vectors without structure and small windows: the first curves miss most neighbours.
    rng = np.random.default_rng(5)
    for size in (400, 1200):
        vectors = rng.normal(size=(size, 8))
        table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, k=5, block=20).collect()}
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        want = {(q, int(v)) for q in range(0, size, 20) for v in np.argsort(-scores[q])[:5]}
        assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_many_equal_vectors_and_odd_rows(spark):
    # A third of all rows share one vector; ids repeat, a vector is too short, and columns clash.
    rows = [(i, [1.0, 2.0] if i % 3 == 0 else [float(i % 7), -1.0 - i], 1.0, 1) for i in range(3000)]
    rows += [rows[0], (5000, [9.0], 1.0, 1)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double, rank int"), k=3)
    near = {}
    for r in got.orderBy("query_id", "rank").collect():
        near.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(near) == 150
    assert near[0][0] == (3, 5.0) and near[60] == [(0, 5.0), (3, 5.0), (6, 5.0)]


def test_hilbert_neighbours_are_one_step_apart():
    side = 1 << 3
    cells = np.array([(a, b) for a in range(side) for b in range(side)])
    order = cells[np.argsort(neighbours.hilbert_keys(cells))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_no_rows(spark, tmp_path, model):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_pages(pages, model).count() == 0
    warc.write_warc(pages, f"{tmp_path}/empty")
    assert warc.read_warc(spark, f"{tmp_path}/empty").count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
