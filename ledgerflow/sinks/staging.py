"""Staged bulk loads: fill a per-run stage folder with CSV files, load them by position, purge.

The stage is a fresh folder per run, named by target and run time, so resetting it never
deletes anything. A load reads every staged file once with a named format, appends the rows
to the target through Spark's job commit, and deletes them last. A history notes the files
before and after the load, so none is ever loaded twice, whenever a crash comes. Only files
written by :func:`stage_files` in the same run are ever deleted.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rules import quote
from ..sources.files import CSV_DIALECT
from .files import TIMESTAMP_TEXT, parse_timestamp_ntz, write_csv


HISTORY = "file string, done boolean"


class InterruptedLoad(RuntimeError):
    """An earlier load of the same files stopped half-way; whether their rows arrived is unknown."""


@dataclass(frozen=True)
class FileFormat:
    """A named CSV load format: delimiter, optional double quotes, one header line skipped."""

    name: str = "csv_optionally_quoted_with_header"
    delimiter: str = ","
    quote: str = '"'
    header: bool = True
    timestamp_pattern: str | None = TIMESTAMP_TEXT
    encoding: str = "UTF-8"


@dataclass(frozen=True)
class Stage:
    """A stage folder filled by this run, and the files this run wrote into it."""

    folder: str
    files: tuple[str, ...]


def stage_files(df: DataFrame, stage_root: str, target: str) -> Stage:
    """Write ``df`` as headed CSV files into a new folder ``<stage_root>/<target>-<time>-<id>``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    folder = f"{stage_root.rstrip('/')}/{target}-{stamp}-{uuid.uuid4().hex[:8]}"
    write_csv(df, folder)
    return Stage(folder, tuple(list_files(df.sparkSession, folder)))


def list_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Data files in a folder (names only, listed through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(path)
                  if s.isFile() and str(s.getPath().getName()).endswith(suffix))


def delete_files(spark: SparkSession, files: list[str]) -> int:
    """Delete the given files (never folders); returns how many were removed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        if path.getFileSystem(conf).delete(path, False):
            removed += 1
    return removed


def read_staged(spark: SparkSession, files: list[str], schema: T.StructType, fmt: FileFormat) -> DataFrame:
    """Read staged files by column position into ``schema``; any value that does not fit fails.

    Text is read first, then cast under ANSI rules, so a bad number or timestamp raises
    instead of turning into null.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.options(**CSV_DIALECT).option("header", str(fmt.header).lower())
                .option("sep", fmt.delimiter).option("quote", fmt.quote).option("encoding", fmt.encoding)
                .option("enforceSchema", "true").option("mode", "FAILFAST").schema(text_schema).csv(files))

    def cast(f: T.StructField):
        c = F.col(quote(f.name))
        if isinstance(f.dataType, T.TimestampNTZType):
            return F.when(c.isNotNull(), parse_timestamp_ntz(c, fmt.timestamp_pattern)).alias(f.name)
        if isinstance(f.dataType, T.TimestampType):
            return F.when(c.isNotNull(), F.to_timestamp(c, fmt.timestamp_pattern)).alias(f.name)
        return c.cast(f.dataType).alias(f.name)

    return raw.select(*[cast(f) for f in schema.fields])


def copy_into(spark: SparkSession, target_fqn: str, stage: Stage, fmt: FileFormat, history_path: str,
              purge: bool = True) -> int:
    """``COPY INTO target FROM @stage FILE_FORMAT = fmt [PURGE = TRUE]``; returns files loaded.

    The history notes each file as started before the load and as done after it. Files that
    are done are skipped. A file that was started only may be in the target or not, so
    :class:`InterruptedLoad` is raised and nothing is loaded until someone has looked. The rows
    are appended with ``insertInto`` (one atomic job commit), and the stage's files are deleted
    last (files this run staged; nothing else in the folder).
    """
    target_schema = spark.table(target_fqn).schema
    present = set(list_files(spark, stage.folder))
    staged = [f for f in stage.files if f in present]
    done = _known_files(spark, staged, history_path)
    if unsure := sorted(f for f, is_done in done.items() if not is_done):
        raise InterruptedLoad(f"an earlier load of {unsure[0]} ({len(unsure)} files) did not finish")
    fresh = [f for f in staged if f not in done]
    if fresh:
        _note(spark, fresh, False, history_path)
        read_staged(spark, fresh, target_schema, fmt).write.insertInto(target_fqn)
        _note(spark, fresh, True, history_path)
    if purge:
        delete_files(spark, staged)
    return len(fresh)


def _known_files(spark: SparkSession, files: list[str], history_path: str) -> dict[str, bool]:
    """Which of ``files`` the load history names, and whether their load is done."""
    if not files or not list_files(spark, history_path, ".parquet"):
        return {}
    history = spark.read.schema(HISTORY).parquet(history_path)
    asked = spark.createDataFrame([(f,) for f in files], "file string")
    return dict(history.join(asked, "file").groupBy("file").agg(F.max("done")).collect())


def _note(spark: SparkSession, files: list[str], done: bool, history_path: str) -> None:
    spark.createDataFrame([(f, done) for f in files], HISTORY).write.mode("append").parquet(history_path)
