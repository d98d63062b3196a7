"""Taxi-trip jobs: monthly Parquet load, format conversion, database loads, staged loads,
quality report and trip analytics.

Each job takes ``(spark, data_dir)`` with a ``taxi_trips`` Parquet table in ``data_dir``.
Analytics over the cleaned trips use the cleaning plan directly (filter, then one
``distinct``), which is exactly what the load publishes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.missing import any_missing
from ...operators.cleaning import drop_duplicates, drop_missing
from ...operators.rules import quote
from ...session import run_folder
from ...sinks.staging import FileFormat, copy_into, stage_files
from ...sources.files import read_csv_schema, read_table
from ...tables.catalog import Warehouse
from ...tables.spec import TableSpec

TAXI_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
])
TAXI_COLUMNS = [f.name for f in TAXI_SCHEMA.fields]
TIMESTAMP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def clean_trips(trips: DataFrame) -> DataFrame:
    """Rows without null or NaN, one copy of each.

    Dropping incomplete rows before the ``distinct`` gives the same rows as the other order
    (both act on whole rows) and shuffles less.
    """
    return drop_duplicates(drop_missing(trips))


def write_create_new(spark: SparkSession, data_dir: str, table: str = "taxi_trips_copy") -> DataFrame:
    """Create a new table holding exactly the input trips; fail, changing nothing, if it exists."""
    wh = Warehouse(spark, f"taxi_{uuid.uuid4().hex[:10]}")
    trips = raw_trips(spark, data_dir)
    return create_new_table(wh, table, trips)


def create_new_table(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    return wh.create_table(TableSpec(table, rows.schema), rows, if_not_exists=False, validate=False)


def read_back_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType) -> DataFrame:
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
               .option("preferTimestampNTZ", "true").load())
    return df.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def embedded_database_url(name: str) -> str:
    """An in-memory embedded database visible only to this process (no server, no port)."""
    return f"jdbc:derby:memory:{name};create=true"


def copy_into_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned trips as CSV, load the stage by position into an empty target, purge."""
    wh = Warehouse(spark, f"taxi_{uuid.uuid4().hex[:10]}")
    cleaned = clean_trips(raw_trips(spark, data_dir))
    target = "taxi_trips_loaded"
    wh.create_table(TableSpec(target, TAXI_SCHEMA), validate=False)
    stage = stage_files(cleaned, f"{wh.location}/_stage", target)
    copy_into(spark, wh.fqn(target), stage, FileFormat(), f"{wh.location}/_load_history/{target}")
    return wh.table(target)


def quality_report(trips: DataFrame, month_start: dt.date) -> DataFrame:
    """Rows failing each check of a monthly load; always six rows.

    One aggregate folds equal rows (nulls and NaN equal) with their copy counts; every check
    is a flag on the distinct row weighted by its copies, so the whole report is one shuffle
    plus a one-row aggregate.
    """
    next_month = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    rows = trips.groupBy(*[quote(c) for c in trips.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    pickup = F.col("tpep_pickup_datetime")
    start = F.lit(f"{month_start.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{next_month.isoformat()} 00:00:00").cast("timestamp_ntz")
    flags = {
        "missing_value": any_missing(trips),
        "pickup_outside_month": ~((pickup >= start) & (pickup < end)),
        "dropoff_before_pickup": F.col("tpep_dropoff_datetime") < pickup,
        "negative_total": F.col("total_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
    }
    sums = rows.agg(
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_row"),
        *[F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("_copies")).otherwise(0)).alias(name)
          for name, cond in flags.items()])
    names = ["repeated_row", *flags]
    entries = F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n_rows"))
                        for n in names])
    return sums.select(F.explode(entries).alias("e")).select("e.check_name", "e.n_rows")


def taxi_quality_report(spark: SparkSession, data_dir: str, month: str = "2026-03") -> DataFrame:
    """Data-quality counts of the raw trips for a monthly load (default March 2026)."""
    year, mon = (int(x) for x in month.split("-"))
    return quality_report(raw_trips(spark, data_dir), dt.date(year, mon, 1))


def taxi_zone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers, fares and revenue per pick-up date and zone, over the cleaned trips.

    A zone holding a large share of trips folds map-side in the partial aggregate.
    """
    cleaned = clean_trips(raw_trips(spark, data_dir))
    return (cleaned.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "PULocationID")
                   .agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").alias("passengers"),
                        F.sum("fare_amount").alias("fare"), F.sum("total_amount").alias("revenue")))


def taxi_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up date and payment type over the cleaned trips: trips, fares, tips, and the
    tip rate (tips over fares; null when the fares sum to zero)."""
    cleaned = clean_trips(raw_trips(spark, data_dir))
    sums = (cleaned.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "payment_type")
                   .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare"),
                        F.sum("tip_amount").alias("tips")))
    return sums.withColumn("tip_rate", F.when(F.col("fare") != 0, F.col("tips") / F.col("fare")))


def approx_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile fare per pick-up zone, with exact trip counts.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank error at most
    ``n / accuracy``), so a hot zone is summarised map-side instead of sorted in one task.
    """
    cleaned = clean_trips(raw_trips(spark, data_dir))
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (cleaned.groupBy("PULocationID")
                   .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
                   .select("PULocationID", "trips", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90")))


HOUR = 3600 * 1_000_000  # in microseconds


def demand_grid(trips: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Pick-ups per zone and hour from ``first`` to ``last``, hours without trips included."""
    start, end = (F.lit(f"{day} {time}").cast("timestamp_ntz") for day, time in ((first, "00:00:00"), (last, "23:00:00")))
    hours = zones.withColumn("pickup_hour", F.explode(F.sequence(start, end, F.expr("interval 1 hour"))))
    hour = F.expr("cast(to_date(tpep_pickup_datetime) as timestamp_ntz) + make_dt_interval(0, hour(tpep_pickup_datetime))")
    counts = trips.groupBy("PULocationID", hour.alias("pickup_hour")).agg(F.count("*").alias("trips"))
    return hours.join(counts, ["PULocationID", "pickup_hour"], "left").fillna(0, ["trips"])


def demand_forecast(trips: DataFrame, train_from: dt.date, train_to: dt.date, test_from: dt.date, test_to: dt.date,
                    model_path: str) -> DataFrame:
    """Forecast pick-ups per zone and hour with a Poisson regression on the training days.

    A zone's mean sets the level; the model learns how hours of the day and weekends differ from
    it, from all zones together. The model is saved to ``model_path``. Without trips in the training
    days there are no zones, no model and no rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    day = F.to_date("tpep_pickup_datetime")
    training = trips.filter(day.between(F.lit(train_from), F.lit(train_to)))
    hours = 24 * ((train_to - train_from).days + 1)
    zones = training.groupBy("PULocationID").agg(F.log(F.count("*") / hours).alias("level"))

    def grid(first: dt.date, last: dt.date) -> DataFrame:
        rows = demand_grid(trips.filter(day.between(F.lit(first), F.lit(last))), zones, first, last)
        return rows.withColumn("hour", F.hour("pickup_hour")).withColumn("weekend", F.weekday("pickup_hour").isin(5, 6).cast("int"))

    target = grid(test_from, test_to)
    if zones.isEmpty():
        return target.select("pickup_hour", "PULocationID", "trips", F.lit(0.0).alias("forecast"))
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["hour"], outputCols=["hours"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hours", "weekend"], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", offsetCol="level", labelCol="trips", predictionCol="forecast",
                                    regParam=1e-4)]).fit(grid(train_from, train_to))
    model.write().save(model_path)
    return model.transform(target).select("pickup_hour", "PULocationID", "trips", "forecast")


def taxi_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-ups per zone and hour of 25-31 March 2026, forecast from 1-24 March."""
    folder = run_folder(spark, "demand_model")
    clean_trips(raw_trips(spark, data_dir)).select("PULocationID", "tpep_pickup_datetime").write.parquet(f"{folder}/trips")
    return demand_forecast(spark.read.parquet(f"{folder}/trips"), dt.date(2026, 3, 1), dt.date(2026, 3, 24), dt.date(2026, 3, 25),
                           dt.date(2026, 3, 31), f"{folder}/model")


TIP_FEATURES = ["fare_amount", "trip_distance", "extra", "mta_tax", "tolls_amount", "improvement_surcharge",
                "congestion_surcharge", "Airport_fee", "passenger_count", "RatecodeID", "VendorID"]
