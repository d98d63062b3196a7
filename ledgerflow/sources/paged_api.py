"""A paged search API as a Spark source: one partition, and so one task, per page.

A task asks for its page until an answer is usable or its tries are used up. Every answer is
landed as a small file of its own as soon as it arrives. A later run counts the landed answers
and asks only for pages that still need one, so a stop at any point costs no request.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..session import run_folder

PAGE_SIZE = 50
LAST_OFFSET = 900  # offsets 0, 50, ..., 900: 19 pages, at most 950 items per search
MAX_TRIES = 4  # one try and three retries

PAGE = ["search_term", "market", "page_offset"]
ANSWER_SCHEMA = "search_term string, market string, page_offset int, try int, usable boolean, http_status int, body string"
ANSWER = pa.schema([("search_term", pa.string()), ("market", pa.string()), ("page_offset", pa.int32()), ("try", pa.int32()),
                    ("usable", pa.bool_()), ("http_status", pa.int32()), ("body", pa.string())])

# (search term, market, offset, tries before this one) -> (HTTP status, body)
Fetch = Callable[[str, str, int, int], tuple[int, str]]


def page_requests(searches: DataFrame, page_size: int = PAGE_SIZE, last_offset: int = LAST_OFFSET) -> DataFrame:
    """One request per (search term, market, offset); ``searches`` has ``search_term`` and ``market``."""
    return (searches.select("search_term", "market").distinct()
                    .select("search_term", "market",
                            F.explode(F.sequence(F.lit(0), F.lit(last_offset), F.lit(page_size))).alias("page_offset"),
                            F.lit(page_size).alias("page_limit")))


def is_usable(status: int, body: str | None) -> bool:
    """A page can be used if the API answered 200 with valid JSON."""
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    try:
        json.loads(body or "", parse_constant=refuse)
    except ValueError:
        return False
    return status == 200


def paged_api(fetch: Fetch, pause: float = 1.0, max_tries: int = MAX_TRIES) -> type[DataSource]:
    """The source ``paged_api`` over ``fetch``, which runs in the tasks.

    Options: ``requests``, Parquet files with a page to ask for and its earlier ``tries`` per row,
    and ``path``, the folder where answers land. The pause before a retry doubles with each try.
    """
    class PageReader(DataSourceReader):
        def __init__(self, options: dict):
            self.requests, self.landing = options["requests"], options["path"]

        def partitions(self) -> list[InputPartition]:
            files, folder = pyarrow.fs.FileSystem.from_uri(self.requests)
            return [InputPartition(tuple(row.values())) for row in pq.read_table(folder, filesystem=files).to_pylist()]

        def read(self, partition: InputPartition | None) -> Iterator[tuple]:
            if partition is None:  # no pages
                return
            *page, tries = partition.value
            files, folder = pyarrow.fs.FileSystem.from_uri(self.landing)
            files.create_dir(folder)
            name = hashlib.sha1(json.dumps(page).encode()).hexdigest()
            while tries < max_tries:
                path = f"{folder}/{name}-{tries}.parquet"
                if files.get_file_info(path).is_file:  # this task ran before: its answers are there
                    answer = pq.read_table(path, filesystem=files).to_pylist()[0]
                else:
                    if tries:
                        time.sleep(pause * 2 ** (tries - 1))
                    status, body = fetch(*page, tries)
                    answer = dict(zip(ANSWER.names, (*page, tries + 1, is_usable(status, body), status, body)))
                    # Readers skip names that start with an underscore, so they see whole files only.
                    pq.write_table(pa.Table.from_pylist([answer], ANSWER), f"{folder}/_{name}", filesystem=files)
                    files.move(f"{folder}/_{name}", path)
                yield tuple(answer.values())
                if answer["usable"]:
                    return
                tries += 1

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return ANSWER_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return PageReader(self.options)

    return PagedApi


def landed_answers(spark: SparkSession, landing: str) -> DataFrame:
    """Every answer that has arrived; none before the first one has."""
    files, folder = pyarrow.fs.FileSystem.from_uri(landing)
    found = files.get_file_info(pyarrow.fs.FileSelector(folder, allow_not_found=True))
    return spark.read.schema(ANSWER_SCHEMA).parquet(landing) if found else spark.createDataFrame([], ANSWER_SCHEMA)


def page_states(answers: DataFrame) -> DataFrame:
    """One row per page: how many answers it got, and the last one."""
    last = F.max_by(F.struct("usable", "http_status", "body"), "try").alias("last")
    return answers.groupBy(*PAGE).agg(F.count("*").cast("int").alias("tries"), last).select(*PAGE, "tries", "last.*")


def crawl(requests: DataFrame, fetch: Fetch, landing: str, pause: float = 1.0, max_tries: int = MAX_TRIES) -> DataFrame:
    """Fetch the pages of ``requests`` that still need an answer; return the state of all landed pages.

    A page is asked for at most ``max_tries`` times over all runs with the same ``landing``.
    """
    spark = requests.sparkSession
    done = page_states(landed_answers(spark, landing)).select(*PAGE, "tries", "usable")
    open_pages = (requests.select(*PAGE).distinct().join(done, PAGE, "left").fillna({"tries": 0, "usable": False})
                          .filter(~F.col("usable") & (F.col("tries") < max_tries)).select(*PAGE, "tries"))
    pending = run_folder(spark, "api-requests")
    open_pages.write.parquet(pending)
    spark.dataSource.register(paged_api(fetch, pause, max_tries))
    spark.read.format("paged_api").option("requests", pending).load(landing).write.format("noop").mode("overwrite").save()
    return page_states(landed_answers(spark, landing))


def replay_pages(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Answer requests from recorded responses, one per request: a 200 if any, else the latest.

    This is how a landing job is rerun from what was already fetched, without calling the
    API: an equi-join on the request, then one aggregate per request.
    """
    ranked = recorded.select(
        "search_term", "market", "page_offset",
        F.struct((F.col("http_status") == 200).alias("ok"), F.col("fetched_at"), F.col("page_id")).alias("_rank"),
        F.struct("fetched_at", "http_status", "body").alias("_page"))
    best = (ranked.groupBy("search_term", "market", "page_offset")
                  .agg(F.max_by("_page", "_rank").alias("_page")))
    return (requests.join(best, ["search_term", "market", "page_offset"], "left")
                    .select("search_term", "market", "page_offset", "_page.fetched_at", "_page.http_status",
                            "_page.body"))


def land_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write fetched pages to ``path`` exactly once (an existing landing fails) and read them back."""
    pages.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
