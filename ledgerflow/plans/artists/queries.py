"""Artist-search jobs: land API pages, flatten artists into a table, count genres.

A page is usable when the API answered 200 and its body is valid JSON; other pages are
quarantined. Each artist in ``artists.items`` becomes one row of seven columns; the same
artist seen on several pages or searches merges into one row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.missing import normalize_missing
from ...operators.cleaning import drop_duplicates, drop_missing
from ...session import run_folder
from ...sources.files import read_table
from ...sources.paged_api import Fetch, crawl, land_pages, page_requests, replay_pages
from ...tables.catalog import Warehouse
from ...tables.spec import TableSpec

ITEM = T.StructType([
    T.StructField("external_urls", T.StructType([T.StructField("spotify", T.StringType())])),
    T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("type", T.StringType()),
])
BODY = T.StructType([
    T.StructField("artists", T.StructType([T.StructField("items", T.ArrayType(ITEM))])),
    T.StructField("_corrupt_record", T.StringType()),
])
ARTIST_SCHEMA = T.StructType([
    T.StructField("personal_page", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("genres", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("type", T.StringType()),
])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed body and whether they are usable (status 200, valid JSON).

    ``from_json`` parses each body once; only bodies it flags are re-checked with
    ``try_parse_json``, so a well-formed body with an odd field type still counts as JSON.
    """
    parsed = pages.withColumn("_body", F.from_json("body", BODY, {"columnNameOfCorruptRecord": "_corrupt_record"}))
    valid_json = F.when(F.col("_body").isNull(), F.lit(False)).when(
        F.col("_body._corrupt_record").isNull(), F.lit(True)).otherwise(F.try_parse_json("body").isNotNull())
    return parsed.withColumn("usable", F.coalesce(F.col("http_status") == 200, F.lit(False)) & valid_json)


def flatten_artists(usable: DataFrame) -> DataFrame:
    """One row per artist item: link, follower count, genres joined by ', ', id, name, popularity, type."""
    items = usable.select(F.explode("_body.artists.items").alias("a"))
    return items.select(
        F.col("a.external_urls.spotify").alias("personal_page"),
        F.col("a.followers.total").alias("followers"),
        F.array_join("a.genres", ", ", "None").alias("genres"),
        F.col("a.id").alias("id"), F.col("a.name").alias("name"),
        F.col("a.popularity").alias("popularity"), F.col("a.type").alias("type"))


def checked_artists(flat: DataFrame) -> DataFrame:
    """Tokens to null (no genres becomes null); a missing count fails."""
    counts_present = F.col("followers").isNotNull() & F.col("popularity").isNotNull()
    return normalize_missing(flat).withColumn(
        "followers", F.when(counts_present, F.col("followers")).otherwise(
            F.raise_error(F.lit("artist without followers or popularity"))).cast("long"))


def clean_artists(flat: DataFrame) -> DataFrame:
    """Checked artists, equal ones merged, incomplete ones dropped."""
    return drop_missing(drop_duplicates(checked_artists(flat)))


def quarantine_pages(parsed: DataFrame, path: str) -> DataFrame:
    """Write the unusable pages to ``path``; returns the usable ones."""
    parsed.filter(~F.col("usable")).drop("_body", "usable").write.mode("errorifexists").parquet(path)
    return parsed.filter("usable")


def scan_paged_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one response per page request (offsets 0 to 900 by 50) for every recorded search.

    The responses are replayed from the recorded pages table: a 200 where one was fetched,
    otherwise the latest error, so a page fetched twice lands once.
    """
    recorded = read_table(spark, data_dir, "artist_pages")
    requests = page_requests(recorded)
    landing = f"{run_folder(spark, 'artist_pages')}/landed"
    return land_pages(spark, replay_pages(requests, recorded), landing)


def crawl_artists(searches: DataFrame, fetch: Fetch, landing: str, pause: float = 1.0) -> DataFrame:
    """Fetch the pages ``(search_term, market, page_offset)`` that have no usable answer yet.

    Throttled and failed pages are asked for again, at most four times over all runs. Every
    answer lands as it arrives, so a stopped crawl goes on where it was. One row per page.
    """
    return crawl(searches, fetch, landing, pause)


def cleaned_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = parse_pages(read_table(spark, data_dir, "artist_pages"))
    return clean_artists(flatten_artists(pages.filter("usable")))


def artist_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists listing each genre, over the loaded artist table."""
    artists = cleaned_artists(spark, data_dir)
    return (artists.select("id", F.explode(F.split("genres", ", ")).alias("genre"))
                   .groupBy("genre").agg(F.count_distinct("id").alias("artists")))
