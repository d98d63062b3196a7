"""WARC archives: written with Spark's text writer, read with a Python data source.

The reader plans one partition per archive file. Filters on record headers are pushed into it:
it parses a record's headers first and jumps over the payload of a record that doesn't match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    StringStartsWith)

from ledgerflow.llm.common import read_table, stored
from ledgerflow.session import run_folder

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE = "\r\n"

# Columns that come from headers of the same meaning, and so can be filtered before decoding.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}


def sha1_base32(data: Column) -> Column:
    """SHA-1 as 32 base-32 letters: five hexadecimal digits make four letters."""
    digits = F.sha1(data)
    letters = []
    for part in range(8):
        value = F.conv(F.substring(digits, 5 * part + 1, 5), 16, 10).cast("int")
        letters += [F.substr(
            F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write ``pages`` (page_id, url, html) as WARC 1.1 files in the new folder ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest ``page_id`` is a response and the others are revisits, which refer to it and hold
    only its HTTP headers. A null html is an empty payload, a null url leaves its header out.
    Rows that share the largest id are all responses, and so is a null id.
    """
    payload = F.encode(F.coalesce(pages["html"], F.lit("")), "UTF-8")
    named = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"),
                         F.coalesce(pages["html"], F.lit("")).alias("html"),
                         F.octet_length(payload).alias("bytes"), sha1_base32(payload).alias("digest"))
    # Only payloads that occur more than once are joined back: a small table if few repeat.
    repeated = stored(named.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                           .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
                           .filter("n > 1").drop("n"), "warc-repeated")
    records = named.join(repeated, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False)))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(2 * LINE))

    def record_id(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    block_bytes = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    fields = [
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "%0A")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(F.col("revisit"), record_id(F.col("first_id")))),
        ("WARC-Profile", F.when(F.col("revisit"), F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", block_bytes.cast("string")),
    ]
    head = F.concat_ws(LINE, F.lit("WARC/1.1"), *[F.concat(F.lit(name + ": "), value) for name, value in fields])
    record = F.concat(head, F.lit(2 * LINE), http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    # A record ends in two line ends, which the text writer puts after each row.
    records.select(record.alias("value")).write.option("lineSep", 2 * LINE) \
           .option("maxRecordsPerFile", records_per_file).text(path)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``. With option ``payload=false`` no payload is decoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in HEADERS) + ", payload_bytes long, payload string"

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.filters: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take the filters on header columns; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if column in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)):
                values = () if isinstance(f, IsNotNull) else tuple(f.value) if isinstance(f, In) else (f.value,)
                self.filters.append((column, type(f).__name__, values))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files, folder = pyarrow.fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(pyarrow.fs.FileSelector(folder))
        return [InputPartition(f.path) for f in found if f.is_file and f.size and f.base_name[0] not in "._"]

    def matches(self, row: dict[str, str | None]) -> bool:
        for column, kind, values in self.filters:
            value = row[column]
            if value is None or (kind == "StringStartsWith" and not value.startswith(values[0])) \
                    or (kind in ("EqualTo", "In") and value not in values):
                return False
        return True

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # no files
            return
        files, _ = pyarrow.fs.FileSystem.from_uri(self.path)
        with files.open_input_file(partition.value) as file:
            yield from self.records(file)

    def records(self, file) -> Iterator[tuple]:
        at, size = 0, file.size()
        while at < size:
            head, at = _head(file, at)
            row = {column: head.get(name) for column, name in HEADERS.items()}
            end = at + int(head["content-length"])
            if self.matches(row):
                http, body = _head(file, at)
                payload = file.read_at(end - body, body).decode("utf-8") if self.with_payload else None
                yield (*row.values(), int(http["content-length"]), payload)
            at = end + 2 * len(LINE)


def _head(file, at: int) -> tuple[dict[str, str], int]:
    """Header fields from position ``at`` (names in lower case), and where they end."""
    data, more = b"", 1024
    while (end := data.find(b"\r\n\r\n")) < 0:
        got = file.read_at(more, at + len(data))
        if not got:
            raise ValueError(f"record headers at byte {at} don't end")
        data, more = data + got, 2 * more
    fields = (line.partition(":") for line in data[:end].decode("utf-8").split(LINE)[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, at + end + 4


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read their records back."""
    path = run_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path)

    def page_id(column: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({column}, '^<urn:page:(-?[0-9]+)>$', 1) as bigint)").alias(column)

    return read_warc(spark, path, payload=False).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page_id("refers_to"))
