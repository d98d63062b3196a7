"""The nightly refresh: trips, customers, retail lines and artists loaded as one job.

The four tables stand for the same night, so they change together or not at all, and the job
says for every load what became of each row it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...functions.missing import any_missing
from ...operators.cleaning import drop_missing
from ...operators.rules import quote
from ...session import run_folder
from ...tables.catalog import Warehouse
from ...tables.spec import TableSpec
from ..artists.queries import ARTIST_SCHEMA, checked_artists, flatten_artists, parse_pages, quarantine_pages
from ..customers.queries import CUSTOMER_TARGET_SPEC, customer_details
from ..retail.queries import RETAIL_SCHEMA, typed_lines

REPORT = ("load_name string, rows_read bigint, rows_repeated bigint, rows_incomplete bigint, "
          "rows_loaded bigint, columns_loaded int")


def refresh_warehouse(wh: Warehouse, trips: DataFrame, customers: DataFrame, lines: DataFrame, pages: DataFrame,
                      quarantine_path: str | None = None) -> DataFrame:
    """Replace all four tables, or none if any load fails; returns one row of counts per load.

    Each source is read once: its equal rows are merged and counted in one aggregate, which is
    stored. Table and counts both come from there, so they agree even if the source changes
    meanwhile or tasks are run again. Unusable artist pages go to ``quarantine_path``.
    """
    folder = run_folder(wh.spark, "refresh")
    usable = quarantine_pages(parse_pages(pages), quarantine_path or f"{folder}/quarantine")
    loads = {
        "etl_taxi_parquet": (TableSpec("taxi_trips", trips.schema), trips),
        "etl_customer_db": (CUSTOMER_TARGET_SPEC, customer_details(customers)),
        "etl_retail_csv": (TableSpec("online_retail", RETAIL_SCHEMA), typed_lines(lines)),
        "etl_artist_api": (TableSpec("artists", ARTIST_SCHEMA), checked_artists(flatten_artists(usable))),
    }
    merged = {}
    for name, (_, rows) in loads.items():
        counted = rows.groupBy(*map(quote, rows.columns)).agg(F.count(F.lit(1)).alias("_copies"))
        counted.write.parquet(f"{folder}/{name}")
        merged[name] = wh.spark.read.schema(counted.schema).parquet(f"{folder}/{name}")
    wh.replace_together([(spec, drop_missing(merged[name].drop("_copies"))) for name, (spec, _) in loads.items()])

    report = []
    for name, (spec, _) in loads.items():
        read, different, incomplete = merged[name].agg(
            F.coalesce(F.sum("_copies"), F.lit(0)), F.count(F.lit(1)), F.count_if(any_missing(merged[name]))).first()
        table = wh.table(spec.name)
        report.append((name, read, read - different, incomplete, table.count(), len(table.columns)))
    return wh.spark.createDataFrame(report, REPORT)
