"""Single-step taxi jobs: each applies one source, sink or cleaning operator to the trips.

Scans with the file's own schema, CSV and Parquet writes read back, staging and loading by
position, a full refresh run twice, dropping incomplete or repeated rows, and the load's
row and column report. Each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ...operators.cleaning import drop_duplicates as distinct_rows
from ...operators.cleaning import drop_missing as complete_rows
from ...session import run_folder
from ...sinks.files import TIMESTAMP_TEXT, write_csv as csv_sink, write_parquet as parquet_sink
from ...sinks.staging import FileFormat, copy_into as copy_staged, read_staged, stage_files as stage
from ...sources.files import read_parquet
from ...tables.catalog import Warehouse
from ...tables.spec import TableSpec
from .queries import TAXI_SCHEMA, clean_trips, load_trips_parquet, raw_trips, read_trips_csv


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips read from Parquet with the schema stored in the file."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/taxi_trips.parquet")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips written as a folder of headed CSV files, read back with the trip schema."""
    folder = f"{run_folder(spark, 'csv')}/trips"
    csv_sink(raw_trips(spark, data_dir), folder)
    return read_trips_csv(spark, folder, TAXI_SCHEMA, TIMESTAMP_TEXT)


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips written as typed Parquet and read back."""
    folder = f"{run_folder(spark, 'parquet')}/trips"
    parquet_sink(raw_trips(spark, data_dir), folder)
    return spark.read.parquet(folder)


def stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned trips staged as CSV files in a fresh per-run folder, read back from the stage."""
    staged = stage(clean_trips(raw_trips(spark, data_dir)), f"{run_folder(spark, 'stage')}", "taxi_trips")
    return read_staged(spark, list(staged.files), TAXI_SCHEMA, FileFormat())


def copy_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged files into a target by column position with a named format, keeping the files."""
    wh = Warehouse(spark, f"copy_{uuid.uuid4().hex[:10]}")
    wh.create_table(TableSpec("taxi_trips", TAXI_SCHEMA), validate=False)
    staged = stage(clean_trips(raw_trips(spark, data_dir)), f"{wh.location}/_stage", "taxi_trips")
    copy_staged(spark, wh.fqn("taxi_trips"), staged, FileFormat(), f"{wh.location}/_load_history/taxi_trips",
                purge=False)
    return wh.table("taxi_trips")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trips table with the cleaned trips twice; the second run replaces the first."""
    wh = Warehouse(spark, f"refresh_{uuid.uuid4().hex[:10]}")
    source = f"{data_dir.rstrip('/')}/taxi_trips.parquet"
    load_trips_parquet(spark, source, wh)
    out, _ = load_trips_parquet(spark, source, wh)
    return out


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without a null or NaN in any column (repeats kept)."""
    return complete_rows(raw_trips(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of trips equal in every column (nulls and NaN equal)."""
    return distinct_rows(raw_trips(spark, data_dir))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns read and loaded by the monthly Parquet load."""
    wh = Warehouse(spark, f"metrics_{uuid.uuid4().hex[:10]}")
    source = f"{data_dir.rstrip('/')}/taxi_trips.parquet"
    extracted = spark.read.parquet(source)
    _, report = load_trips_parquet(spark, source, wh)
    n_extracted = extracted.count()
    return spark.createDataFrame([("extracted", n_extracted, len(extracted.columns)),
                                  ("loaded", report.rows, report.columns)],
                                 "stage string, n_rows bigint, n_columns int")
