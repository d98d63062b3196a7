"""Single-step artist jobs: nested JSON fields, one row per array element, list joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...sources.files import read_table
from .queries import flatten_artists, parse_pages


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, data_dir, "artist_pages")).filter("usable")


def fn_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist item of usable pages as seven flat columns (no cleaning, repeats kept)."""
    return flatten_artists(_usable(spark, data_dir))


def fn_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of ``artists.items``: the page id and the item's artist id."""
    return _usable(spark, data_dir).select("page_id", F.explode("_body.artists.items.id").alias("artist_id"))


def fn_array_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's genres joined by ', ' (an empty list gives '', a null element 'None')."""
    items = _usable(spark, data_dir).select("page_id", F.explode("_body.artists.items").alias("a"))
    return items.select("page_id", F.col("a.id").alias("artist_id"),
                        F.array_join("a.genres", ", ", "None").alias("genres"))
