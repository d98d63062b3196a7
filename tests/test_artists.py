"""Artist jobs: page landing, flattening and genre counts."""

from __future__ import annotations

import json
import uuid

import pytest

from ledgerflow.plans.artists import queries as q
from ledgerflow.plans.sql import load_sql
from ledgerflow.sources.paged_api import crawl, page_requests

from .compare import assert_matches_sql

PKG = "ledgerflow.plans.artists"


@pytest.mark.parametrize("name", ["artist_genre_counts"])
def test_query_matches_sql_definition(spark, medium_dir, name):
    assert_matches_sql(getattr(q, name)(spark, medium_dir), medium_dir, load_sql(PKG, name))


def test_landing_has_one_page_per_request(spark, medium_dir):
    landed = q.scan_paged_api(spark, medium_dir)
    searches = spark.read.parquet(f"{medium_dir}/artist_pages.parquet").select("search_term", "market").distinct()
    assert landed.count() == 19 * searches.count()
    assert landed.select("search_term", "market", "page_offset").distinct().count() == landed.count()


def test_crawl_retries_and_never_asks_for_landed_pages_again(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def fake_api(term, market, offset, tries):
        # A made-up API: throttles the first try for offset 50, never answers offset 100 properly.
        (calls / f"{term}-{offset}-{tries}-{uuid.uuid4().hex}").touch()
        if offset == 100:
            return 200, "cut off {"
        return (429, "") if offset == 50 and not tries else (200, json.dumps({"term": term}))

    def run(*terms):
        searches = spark.createDataFrame([(t, "ES") for t in terms], "search_term string, market string")
        states = crawl(page_requests(searches, last_offset=150), fake_api, f"{tmp_path}/landed", pause=0).collect()
        return {(r.search_term, r.page_offset): (r.tries, r.usable, r.http_status) for r in states}

    first = {("abc", 0): (1, True, 200), ("abc", 50): (2, True, 200), ("abc", 100): (4, False, 200), ("abc", 150): (1, True, 200)}
    assert run("abc") == first
    assert run("abc") == first and len(list(calls.iterdir())) == 8
    assert run("abc", "xyz").items() >= first.items() and len(list(calls.iterdir())) == 16
    # An answer that was lost before the page was usable is asked for again, and no other one.
    next(f for f in (tmp_path / "landed").glob("*-1.parquet") if "abc" in f.read_bytes().decode("latin-1")
         and spark.read.parquet(str(f)).first().page_offset == 50).unlink()
    assert run("abc", "xyz").items() >= first.items() and len(list(calls.iterdir())) == 17


def test_no_genres_is_dropped_and_repeats_merge(spark):
    # Made-up API pages for the test: a repeat, a page without genres, an error and a cut-off body.
    item = {"external_urls": {"spotify": "u"}, "followers": {"total": 5}, "genres": ["a", "b"], "id": "X",
            "name": "Ñame", "popularity": 7, "type": "artist"}
    bare = dict(item, id="Y", genres=[])
    body = json.dumps({"artists": {"items": [item, bare]}})
    rows = [(1, 200, body), (2, 200, body), (3, 500, '{"error": 1}'), (4, 200, body[:40])]
    pages = spark.createDataFrame(rows, "page_id long, http_status int, body string")
    parsed = q.parse_pages(pages)
    assert [r["usable"] for r in parsed.orderBy("page_id").collect()] == [True, True, False, False]
    got = q.clean_artists(q.flatten_artists(parsed.filter("usable"))).collect()
    assert [tuple(r) for r in got] == [("u", 5, "a, b", "X", "Ñame", 7, "artist")]
