"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts are lower-cased; an n-gram is three characters in a row, hashed to one of ``BUCKETS``
features weighted by TF-IDF. Document frequencies come from all learning documents. The weights
are trained on a bounded sample by follow-the-regularised-leader with L1 and L2 penalties, which
leaves most of them zero, and a temperature fitted on documents kept apart calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerflow.llm.common import read_table

BUCKETS = 1 << 16
# Documents per language that the weights are trained on (about; drawn by hash), and the share
# of them kept apart to fit the temperature.
SAMPLE_PER_LANGUAGE = 1500
CALIBRATION_SHARE = 0.2
# Training goes over the sample until this many documents were seen.
UPDATES = 24_000
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.001
PIECE = 1 << 16  # characters looked at together, so that memory doesn't grow with a text


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Feature numbers of all runs of three characters, piece by piece; a space is put at both ends."""
    text = f" {text.lower()} "
    for start in range(0, len(text) - 2, PIECE):
        a = np.frombuffer(text[start:start + PIECE + 2].encode("utf-32-le"), np.uint32)
        mixed = (a[:-2] * np.uint32(0x9E3779B1) ^ a[1:-1]) * np.uint32(0x85EBCA77) ^ a[2:]
        yield (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(16)


def counted_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and how often each occurs."""
    counts = np.zeros(BUCKETS, np.int64)
    for piece in ngrams(text):
        features, times = np.unique(piece, return_counts=True)
        counts[features] += times
    return np.flatnonzero(counts), counts[counts > 0]


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # feature by language, with the inverse document frequency multiplied in
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        total = sum(self.weights[piece].sum(axis=0) for piece in ngrams(text))
        return total / len(text) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` with 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        p = _softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(min(p[best], 1.0))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs, over all of ``docs``: a fixed number of counts."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                present = np.zeros(BUCKETS, bool)
                for piece in ngrams(text):
                    present[piece] = True
                counts += present
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"feature": some, "n": counts[some]})

    found = docs.select("text").mapInPandas(counted, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(BUCKETS)
    for row in found.toLocalIterator():
        frequencies[row.feature] = row.n
    return frequencies


def fit(docs: DataFrame) -> Model:
    """Train on the rows of ``docs`` (text, lang) that have both; without any, all is ``und``.

    Each language's sample is drawn by a hash of the text, so reruns train on the same texts.
    A text of many copies comes in once, so copies can't swell the sample.
    """
    docs = docs.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0))
    frequencies = document_frequencies(docs)
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 0.1
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(map(counted_ngrams, batch["text"]))
            yield pd.DataFrame({"lang": batch["lang"], "f": [f.astype(np.int32) for f, _ in found],
                                "tf": [(n / max(1, n.sum())).astype(np.float32) for _, n in found]})

    sample = docs.filter(chance < F.element_at(shares, F.col("lang"))).distinct().mapInPandas(
        features, "lang string, f array<int>, tf array<float>").toPandas()
    languages = sorted(sizes)
    rows = [(np.asarray(f), np.asarray(tf) * idf[f], languages.index(lang))
            for lang, f, tf in zip(sample["lang"], sample["f"], sample["tf"])]
    # A fixed order that mixes the languages, whatever order the rows arrived in.
    rows.sort(key=lambda r: (r[0].tobytes(), r[1].tobytes(), r[2]))
    order = np.random.default_rng(7).permutation(len(rows))
    apart = int(len(rows) * CALIBRATION_SHARE)
    weights, bias = train([rows[i] for i in order[apart:]] or rows, len(languages))
    model = Model(languages, (weights * idf[:, None]).astype(np.float32), bias)
    model.temperature = calibrate(weights, bias, [rows[i] for i in order[:apart]])
    return model


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights by follow-the-regularised-leader (proximal), one adaptive rate per weight."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))  # the last row is the bias

    def solved(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rng = np.random.default_rng(11)
    for _ in range(max(1, UPDATES // len(rows))):
        for i in rng.permutation(len(rows)):
            f, x, label = rows[i]
            at, x = np.append(f, BUCKETS), np.append(x, 0.1)
            w = solved(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient ** 2
    w = solved(slice(None))
    return w[:-1], w[-1] * 0.1


def calibrate(weights: np.ndarray, bias: np.ndarray, rows: list[tuple]) -> float:
    """The temperature at which the scores of ``rows`` are most likely; 1 without rows."""
    if not rows:
        return 1.0
    logits = np.array([x @ weights[f] + bias for f, x, _ in rows])
    labels = np.array([label for *_, label in rows])

    def loss(t: float) -> float:
        return -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``prediction`` (lang_pred, score) from the whole text of each row.

    The model has a fixed number of features and goes to every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return docs.withColumn("prediction", predicted(docs["text"]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by hash of the id, is not learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    model = fit(docs.filter("not held_out"))
    return identify(docs, model).select("doc_id", "held_out", "prediction.*")
