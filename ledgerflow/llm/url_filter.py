"""URL rules looked up in a cascade of Bloom filters: exact answers without a join.

A rule names a host and the start of a path. It fits that host and its subdomains. From each
URL, a few keys are cut that could be rules: as many host labels and path characters as some
rule has. A first Bloom filter holds the listed keys. It also lets a few others pass, so a
second one holds those of the corpus's keys that passed wrongly, a third one the listed keys
that the second holds wrongly, and so on, until none is left. The keys of all pages took part,
so the answer is exact for every page. The first filter's error rate is the share of listed keys
among all keys: its size follows the list and the logarithm of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
UNLISTED = "allow"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Level:
    """A Bloom filter: ``words`` holds its bits as 64-bit numbers, in order, separated by commas."""

    seed: int
    bits: int
    hashes: int
    words: str = ""

    def places(self, key: Column) -> list[Column]:
        start, step = F.xxhash64(F.lit(self.seed), key), F.xxhash64(key, F.lit(self.seed))
        return [F.pmod(start.bitwiseXOR(F.shiftrightunsigned(step, i)), F.lit(self.bits)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<long>")
        bits = [F.getbit(F.get(words, F.floor(place / 64).cast("int")), F.pmod(place, F.lit(64)).cast("int")) == 1
                for place in self.places(key)]
        return reduce(lambda a, b: a & b, bits)


def bloom_filter(keys: DataFrame, count: int, rate: float, seed: int) -> Level:
    """The filter that holds the column ``key`` and lets about ``rate`` of other keys pass."""
    hashes = max(1, min(48, math.ceil(-math.log2(rate))))
    level = Level(seed, 64 * math.ceil(count * hashes / math.log(2) / 64), hashes)
    places = keys.select(F.explode(F.array(*level.places(F.col("key")))).alias("place"))
    set_bits = places.select(F.floor(F.col("place") / 64).alias("word"),
                             F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bits"))
    empty = keys.sparkSession.range(level.bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = set_bits.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    listed = F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"].cast("string"))
    return Level(seed, level.bits, hashes, words.agg(F.array_join(listed, ",")).first()[0])


def cascade(listed: DataFrame, corpus: DataFrame) -> list[Level]:
    """Filters that tell the keys of ``listed`` from all other keys of ``corpus``; both have a column ``key``.

    An empty list gives no filter and holds nothing.
    """
    listed = listed.select("key").distinct()
    count = listed.count()
    if not count:
        return []
    total = corpus.agg(F.approx_count_distinct("key")).first()[0]
    levels = [bloom_filter(listed, count, min(0.5, count / max(1, total)), 0)]
    passed = corpus.filter(levels[0].holds(F.col("key"))).select("key", F.lit(False).alias("is_listed"))
    wrong = passed.unionByName(listed.withColumn("is_listed", F.lit(True))).groupBy("key").agg(F.max("is_listed").alias("is_listed"))
    held, other = stored(wrong.filter("not is_listed").select("key"), "url-filter-passed"), listed
    while count := held.count():
        levels.append(bloom_filter(held, count, 0.5, len(levels)))
        held, other = other.filter(levels[-1].holds(F.col("key"))), held
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether the cascade's list has the key."""
    if not levels:
        return F.lit(False)
    return levels[0].holds(key) & ~is_listed(levels[1:], key)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path. Both are empty for null, and without ``://``."""
    return (F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER),
            F.coalesce(F.regexp_extract(url, URL, 2), F.lit("")))


def judge(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages``.

    ``rules`` has ``host`` (not empty), ``path`` and ``verdict`` (allow or block). Of the rules
    that fit, the longest wins, then that with the longer host; one that is listed as both
    allows. Without a fitting rule, ``rule`` is null and the verdict ``unlisted``. Repeated pages
    are judged one by one; URLs may be of any length.
    """
    host, path = split_url(pages["url"])
    urls = pages.select(pages["page_id"], host.alias("host"), path.alias("path"))
    listed = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
    shapes = [tuple(row) for row in listed.select(F.size(F.split("host", r"\.")), F.char_length("path")).distinct().collect()]
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))

    def candidate(labels: int, length: int) -> Column:
        end, start = F.substring_index("host", ".", -labels), F.substring("path", 1, length)
        return F.struct((F.char_length(end) + F.char_length(start)).alias("length"), F.char_length(end).alias("host_length"),
                        F.concat(end, start).alias("key"))

    keyed = urls.withColumn("keys", F.array_distinct(F.array(*[candidate(*shape) for shape in sorted(shapes)])))
    corpus = keyed.select(F.explode("keys.key").alias("key"))
    lists = {verdict: cascade(listed.filter(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key")), corpus)
             for verdict in ("allow", "block")}
    best = F.array_max(F.filter("keys", lambda k: is_listed(lists["allow"], k["key"]) | is_listed(lists["block"], k["key"])))
    found = keyed.select("page_id", "host", "path", best["key"].alias("rule"))
    return found.withColumn("verdict", F.when(F.col("rule").isNull(), unlisted)
                                        .when(is_listed(lists["allow"], F.col("rule")), "allow").otherwise("block"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow and block, and the rule that decided."""
    rules = F.array(*[F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
                      for host, path, verdict in RULES])
    return judge(read_table(spark, data_dir, "pages"), spark.range(1).select(F.inline(rules)))
