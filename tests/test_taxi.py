"""Taxi jobs against SQL definition, plus rank checks for quantiles and the tip model's bar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans.sql import load_sql
from ledgerflow.plans.taxi import queries as q
from ledgerflow.tables.catalog import Warehouse

from .compare import duck

SQL_DEFINED_QUERIES = ["copy_into_purge", "write_create_new",
                   "taxi_quality_report", "taxi_zone_daily",
                  "taxi_payment_mix"]


def test_fare_quantiles_within_rank_tolerance(spark, medium_dir):
    got = {r["PULocationID"]: r for r in q.approx_fare_quantiles(spark, medium_dir).collect()}
    _, fares = duck(medium_dir, f"WITH c AS ({load_sql('ledgerflow.plans.taxi', 'clean_trips')}) "
                                "SELECT PULocationID, list(fare_amount ORDER BY fare_amount) FROM c GROUP BY 1")
    assert len(got) == len(fares)
    for zone, values in fares:
        n = len(values)
        row = got[zone]
        assert row["trips"] == n
        for target, value in ((0.5, row["fare_p50"]), (0.9, row["fare_p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"zone {zone}: {value} is not a fare of the zone"
            assert min(abs(r - target * n) for r in ranks) <= 0.01 * n + 1


def test_create_new_fails_when_table_exists(spark, small_dir):
    wh = Warehouse(spark, "taxi_create_test")
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    q.create_new_table(wh, "t", trips)
    with pytest.raises(Exception):
        q.create_new_table(wh, "t", trips.limit(1))
    assert wh.table("t").count() == trips.count()


def test_quality_report_counts_nan_as_missing(spark):
    import datetime as dt
    rows = [(1, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 0, 5), float("nan"), 0.0, -1.0),
            (1, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 0, 5), float("nan"), 0.0, -1.0),
            (2, dt.datetime(2026, 2, 28), dt.datetime(2026, 2, 27), 1.0, 3.0, 5.0)]
    df = spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime timestamp_ntz, "
                                     "tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
                                     "trip_distance double, total_amount double")
    got = dict(q.quality_report(df, dt.date(2026, 3, 1)).collect())
    assert got == {"repeated_row": 1, "missing_value": 2, "pickup_outside_month": 1,
                   "dropoff_before_pickup": 1, "negative_total": 2, "zero_distance": 2}


def test_purge_deletes_only_the_files_it_staged(spark, small_dir, scratch):
    import os

    from ledgerflow.sinks.staging import FileFormat, copy_into, stage_files
    from ledgerflow.tables.spec import TableSpec

    wh = Warehouse(spark, "taxi_purge_test")
    wh.create_table(TableSpec("t", q.TAXI_SCHEMA), validate=False)
    trips = q.clean_trips(q.raw_trips(spark, small_dir))
    stage = stage_files(trips, f"{scratch}/stage", "t")
    foreign = os.path.join(stage.folder.replace("file:", ""), "kept.csv")
    with open(foreign, "w") as f:
        f.write("not staged by the load\n")
    assert copy_into(spark, wh.fqn("t"), stage, FileFormat(), f"{scratch}/history") == len(stage.files)
    assert os.path.exists(foreign)
    assert wh.table("t").count() == trips.count()
    assert copy_into(spark, wh.fqn("t"), stage, FileFormat(), f"{scratch}/history") == 0
    assert wh.table("t").count() == trips.count()


def test_interrupted_load_is_not_repeated(spark, scratch):
    from ledgerflow.sinks.staging import FileFormat, InterruptedLoad, copy_into, stage_files
    from ledgerflow.tables.spec import TableSpec

    wh = Warehouse(spark, "taxi_interrupted_test")
    numbers = spark.range(3)
    wh.create_table(TableSpec("whole", numbers.schema), validate=False)
    stage = stage_files(numbers.selectExpr("concat('x', id) as id"), f"{scratch}/stage", "whole")
    history = f"{scratch}/history"
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):  # the load itself fails half-way
        copy_into(spark, wh.fqn("whole"), stage, FileFormat(), history)
    with pytest.raises(InterruptedLoad):
        copy_into(spark, wh.fqn("whole"), stage, FileFormat(), history)
    assert wh.table("whole").count() == 0


def test_demand_forecast_beats_the_mean_and_uses_no_later_trip(spark, tmp_path):
    import random
    # Made-up trips: two zones, busy in the afternoon; the week to forecast is known only to the count.
    rng, rows = random.Random(4), []
    for day in range(12):
        for zone, scale in ((1, 6), (2, 2)):
            for hour in range(24):
                rows += [(zone, dt.datetime(2026, 3, 1 + day, hour, 30))] * round(scale * (3 if 12 <= hour < 18 else 0.5) * rng.uniform(0.7, 1.3))
    rows.append((3, dt.datetime(2026, 3, 12, 5)))
    trips = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    days = [dt.date(2026, 3, d) for d in (1, 10, 11, 12)]

    def forecast(known, name):
        return {(r.PULocationID, r.pickup_hour): r for r in q.demand_forecast(known, *days, f"{tmp_path}/{name}").collect()}

    got = forecast(trips, "a")
    assert len(got) == 2 * 48 and all(r.forecast >= 0 for r in got.values())
    assert sum(r.trips for r in got.values()) == sum(zone < 3 and t.day in (11, 12) for zone, t in rows)
    mean = {zone: sum(z == zone and t.day <= 10 for z, t in rows) / 240 for zone in (1, 2)}
    assert sum((r.forecast - r.trips) ** 2 for r in got.values()) < 0.5 * sum((mean[z] - r.trips) ** 2 for (z, _), r in got.items())
    blind = forecast(trips.filter("tpep_pickup_datetime < '2026-03-11'"), "b")
    assert all(abs(r.forecast - got[key].forecast) < 1e-6 and r.trips == 0 for key, r in blind.items())
