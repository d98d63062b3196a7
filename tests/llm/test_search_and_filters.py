"""Filter audit, URL rules and lexical search against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import filter_audit, lexical_search, url_filter

from .conftest import prose


def audit_by_hand(docs, labels):
    """Each order applied filter by filter to the list of documents."""
    marks = {doc_id: (q == 1, t == 1) for doc_id, q, t in labels}
    failed = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in docs)}
        failed.append((lang or "", {f for f in fails if fails[f]}, *marks.get(doc_id, (False, False))))
    rows = {}
    for part in {f[0] for f in failed}:
        mine, removals = [f for f in failed if f[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                removals[name] += len(gone)
                redundant = sum(name in f[1] for f in mine) - len(gone)
                left = [f for f in left if name not in f[1]]
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, sum(f[1] == {name} for f in mine),
                                                    sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_filter_audit_equals_applying_every_order(spark, docs, no_docs):
    extra = spark.createDataFrame([(100 + i, prose(i, 210).upper() if i % 2 else "same # words " * 90, "fr", "a", 1, 2, "x", "y")
                                   for i in range(6)], docs.schema)
    docs = docs.unionByName(extra).cache()
    labels = [(i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(0, 106, 2)] + [(3, None, 1)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(docs, table).collect()}
    assert got == audit_by_hand(docs.select("doc_id", "text", "lang").collect(), labels)
    assert filter_audit.audit(no_docs, table).isEmpty()


def test_lattice_edges_carry_every_order():
    edges = filter_audit.lattice(5)
    assert len(edges) == 80
    assert sum(orders for state, bit, orders in edges if state == 0) == 120
    assert all(sum(o for _, b, o in edges if b == 1 << f) == 120 for f in range(5))


def verdict_by_hand(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path, host = re.split("[?#]", rest[len(host):])[0], "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(h + p), len(h), v == "allow", h + p, v) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


ODD_URLS = [None, "", "example.net/en/", "https://example.net", "https://EXAMPLE.net/en/1", "http://badexample.com/de/",
            "http://a.b.example.com/de/x?u=http://q.net/", "x://net/", "http://é.NET/#a", "http://net?/x", "http:///en/", "http://org/fr",
            "http://example.com/de/\nnext", "http://" + "a." * 3000 + "net/" + "p" * 9000]


def test_url_rules_equal_a_plain_scan(spark):
    rng = random.Random(5)
    hosts = [".".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 3))) for _ in range(120)]
    paths = ["/", "/a", "/a/", "/b/c/", ""]
    many = [(h, p, rng.choice(["allow", "block"])) for h, p in sorted({(rng.choice(hosts), rng.choice(paths)) for _ in range(150)})]
    urls = ODD_URLS + [f"http://{rng.choice('xyz')}.{rng.choice(hosts)}{rng.choice(paths)}{rng.choice('abc')}" for _ in range(600)]
    pages = spark.createDataFrame([(i, u, "k", "r") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, key string, rule string")
    for rules in (url_filter.RULES, many):
        table = spark.createDataFrame(rules, "host string, path string, verdict string")
        got = {r[0]: tuple(r[1:]) for r in url_filter.judge(pages, table).collect()}
        assert got == {i: verdict_by_hand(u, rules) for i, u in enumerate(urls + urls[:3])}
    assert url_filter.judge(pages.limit(0), table).isEmpty()
    assert {r.verdict for r in url_filter.judge(pages, table.limit(0)).collect()} == {"allow"}


def best_by_hand(docs, items, top):
    def words(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    bags = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    n, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(w for _, bag in bags for w in bag)
    found = set()
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * bag[w] // (1000 * bag[w] + 20 * m))
                        for w in set(words(text)) if bag[w])
            scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, nameless, doc_id) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1):
            found.add((item_id, rank, None if nameless else doc_id, -score))
    return found


@pytest.fixture(scope="module")
def corpus(docs, spark):
    rng = random.Random(3)
    common = prose(9, 60).split()
    extra = [(1000 + i, " ".join(rng.choice(common[:rng.randint(5, 60)]) for _ in range(rng.randint(1, 90))), None, None, 1, 2, "x", "y")
             for i in range(300)]
    return docs.unionByName(spark.createDataFrame(extra, docs.schema)).cache(), common


def test_search_equals_scoring_every_document(spark, monkeypatch, corpus, no_docs):
    monkeypatch.setattr(lexical_search, "QUERY_WORDS", 10)
    docs, common = corpus
    items = [(1, " ".join(common[:20])), (2, "É é-TWO, one!"), (3, None), (4, "?!"), (5, " ".join(common[30:])), (6, "unheard"),
             (None, common[0])]
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = {tuple(r) for r in lexical_search.search(docs, queries).collect()}
    assert got == best_by_hand(docs.select("doc_id", "text").collect(), items, 50)
    assert lexical_search.search(no_docs, queries).isEmpty()
    assert lexical_search.search(docs, queries.limit(0)).isEmpty()


@pytest.mark.parametrize("window,block,top", [(4, 900, 3), (16, 100, 1), (8, 10 ** 6, 10)])
def test_skipped_windows_hold_no_better_document(monkeypatch, corpus, window, block, top):
    for name, value in (("WINDOW", window), ("BLOCK_WORDS", block), ("TOP", top)):
        monkeypatch.setattr(lexical_search, name, value)
    docs, common = corpus
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    batch = pa.RecordBatch.from_pydict({"id": [d for d, _ in rows], "text": [t and t.encode() for _, t in rows]})
    items = [(i, " ".join(common[i:i + 15])) for i in range(0, 60, 5)]
    bags = [set(lexical_search.words(t and t.encode())) for _, t in rows]
    sizes = [len(lexical_search.words(t and t.encode())) for _, t in rows]
    vocabulary = {w: i for i, w in enumerate(sorted({w.encode() for w in common}))}
    weights = lexical_search.word_weights(sum(map(bool, bags)), [sum(w in bag for bag in bags) for w in vocabulary])
    queries = [np.array(sorted({vocabulary[w] for w in text.encode().split()})) for _, text in items]
    best = lexical_search.best_documents([batch], vocabulary, queries, weights, sum(map(bool, bags)), sum(sizes))
    got = {(i, rank, doc_id, score) for (i, _), (scores, ids) in zip(items, best)
           for rank, (doc_id, score) in enumerate(zip(ids.tolist(), scores.tolist()), 1)}
    assert got == best_by_hand(rows, items, top)
