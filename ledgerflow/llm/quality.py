"""Quality rules: text statistics, fixed base rules and robust multivariate outliers.

Each document's statistics are transformed to a short vector. Per language and source, a
minimum-covariance-determinant estimate describes the tight majority of vectors: starting
from medians, concentration steps keep the ``SUPPORT`` share nearest to the current centre
and estimate centre and covariance anew from them, over all rows. A document far from its
group's centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ledgerflow.llm.common import read_table, stored, whole_row

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Vector components: mean word length, symbols per word, repeated lines and repeated words,
# each on a scale on which clean text is about symmetric.
DIM = 4
# Spread that every component is allowed at least, so that a statistic which is 0 in nearly
# all of a group doesn't turn a single small deviation into an outlier.
LEAST_SPREAD = (0.05, 0.1, 0.15, 0.15)
# Share of a group that the estimate rests on, and the factor that makes its covariance that
# of normal data (for 4 components).
SUPPORT, CONSISTENCY = 0.75, 1.486
STEPS = 4
# Groups smaller than this use the estimate of their whole language, or that of all documents.
LEAST_GROUP = 200
# Squared Mahalanobis distance beyond which a document is rejected.
MAX_DISTANCE = 42.0

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Counts behind the rules; a null text has none."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode().split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        covered = -1  # last word already counted
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 2 - max(covered, at - 1)
                covered = at + 2
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated, len(lines)


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(text_statistics, texts), columns=STATISTICS)


def _vector() -> list[Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return [F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_dup_lines") / lines), F.sqrt(F.col("n_repeat_words") / words)]


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(covariances: pd.Series) -> pd.Series:
    floor = np.diag(np.square(LEAST_SPREAD))
    return pd.Series([np.linalg.inv(np.reshape(c, (DIM, DIM)) + floor).ravel() for c in covariances])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under the inverse covariance ``inverse``."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(DIM)]
    return sum((gap[i] * gap[j] * F.col("inverse")[i * DIM + j] for i in range(DIM) for j in range(DIM)), F.lit(0.0))


def estimate(vectors: DataFrame) -> DataFrame:
    """Centre and inverse covariance per ``group`` of ``(group, x)``, by concentration steps.

    All sums are aggregated before they are shuffled, so a dominant group costs no task more.
    """
    start = vectors.groupBy("group").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], 0.5) for i in range(DIM)]).alias("centre"))
    fit = start.withColumn("inverse", _inverse(F.array_repeat(F.lit(0.0), DIM * DIM)))
    for step in range(STEPS):
        fit = stored(fit, f"quality-fit{step}")
        far = vectors.join(fit, "group").withColumn("distance", _distance())
        near = far.join(far.groupBy("group").agg(F.percentile_approx("distance", SUPPORT).alias("limit")), "group") \
                  .filter("distance <= limit")
        # Around the old centre, so that the covariance doesn't drown in rounding.
        gap = [F.col("x")[i] - F.col("centre")[i] for i in range(DIM)]
        moments = near.groupBy("group").agg(
            F.first("centre").alias("old"), F.array(*[F.avg(g) for g in gap]).alias("shift"),
            F.array(*[F.avg(a * b) for a in gap for b in gap]).alias("square"))
        spread = F.array(*[(F.col("square")[i * DIM + j] - F.col("shift")[i] * F.col("shift")[j]) * CONSISTENCY
                           for i in range(DIM) for j in range(DIM)])
        fit = moments.select("group", F.zip_with("old", "shift", lambda a, b: a + b).alias("centre"),
                             _inverse(spread).alias("inverse"))
    return stored(fit, "quality-fit")


def judge(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Statistics and verdict per document: ``row`` (the input's columns, or those of ``carried``),
    the statistics, ``base_failed``, ``distance`` and ``kept``, one row per input row.

    The base rules reject texts under ``MIN_WORDS`` words (null and empty texts too) or with
    over ``MAX_REPEATED_PERCENT`` percent repeated words; only the rest is estimated and
    measured. Null languages and sources are groups like any other.
    """
    row = whole_row(docs) if carried is None else F.struct(*[docs[f"`{name}`"] for name in carried]).alias("row")
    counted = docs.select(row, docs["lang"].alias("lang"), docs["source"].alias("source"),
                          statistics(docs["text"]).alias("s")).select("row", "lang", "source", "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = stored(counted.withColumn("base_failed", failed).withColumn("x", F.array(*_vector())), "quality-rows")

    sizes = rows.filter("not base_failed").groupBy("lang", "source").count()
    in_language = sizes.groupBy("lang").agg(F.sum("count").alias("in_lang"))
    # Nulls are written out, so that a null source isn't taken for its whole language.
    own, language = (F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (["s.lang", "s.source"], ["s.lang"]))
    named = sizes.alias("s").join(in_language.alias("l"), F.expr("s.lang <=> l.lang")).select(
        "s.lang", "s.source", F.when(F.col("count") >= LEAST_GROUP, own)
        .when(F.col("in_lang") >= LEAST_GROUP, language).otherwise("all").alias("group"),
        F.array(own, language, F.lit("all")).alias("groups"))
    named = stored(named, "quality-groups")
    grouped = rows.alias("r").join(named.alias("g"), F.expr("r.lang <=> g.lang and r.source <=> g.source"), "left") \
                  .select("r.*", "group")
    # A language's estimate, and that of all documents, rests on large groups' rows too.
    members = named.select("lang", "source", F.explode("groups").alias("group")).join(named.select("group").distinct(), "group", "left_semi")
    fit = estimate(rows.filter("not base_failed").alias("r").join(
        members.alias("m"), F.expr("r.lang <=> m.lang and r.source <=> m.source")).select("group", "x"))
    return grouped.join(fit, "group", "left").withColumn("distance", _distance()).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False))).select(
        "row", *STATISTICS, "base_failed", "distance", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with their own columns."""
    return judge(docs).filter("kept").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents"), carried=["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
