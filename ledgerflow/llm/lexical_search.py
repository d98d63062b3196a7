"""The best documents for each query by its words, exactly, in one pass over the texts.

A first pass counts documents, words, and the documents holding each query word. In the second,
every task indexes its documents block by block and keeps the best of each query; only these meet
across tasks. Within a block, a query's words of few documents are added up first, document by
document. These sums then count as one more list beside those of the frequent words. Documents
are scored window by window in all lists at once. A window whose highest possible score can't
reach the query's current top is skipped.

Score of a document: over the query's words, ``weight * (10**9 * tf div (1000 * tf + 20 * m))``
in whole numbers, where ``m`` grows with the document's length against the mean.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored
from ledgerflow.operators.relational import top_k_per_group, union_all

TOP = 50
QUERY_WORDS = 20_000  # words of the queries that are searched together
BLOCK_WORDS = 2_000_000  # query words in the documents that are indexed together
WINDOW = 256  # documents scored together
SHORT = 8  # a list is short if at most one document in SHORT has the word
NO_ID = np.iinfo(np.int64).max

# ASCII letters in lower case, digits and all bytes beyond ASCII make words; other bytes are gaps.
GAPS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(GAPS).split()


class Index:
    """Scores of one block of documents, by query word and document, with the peak of each window.

    Entries are sorted by word, then document; ``starts[word * windows + w]`` is the first of a
    word in window ``w`` or later.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, found: list[np.ndarray], weights: np.ndarray, docs: int, total: int):
        self.ids, self.size = ids, len(ids)
        self.windows = -(-self.size // WINDOW)
        places = np.repeat(np.arange(self.size), [len(f) for f in found])
        keys, tf = np.unique(np.concatenate(found).astype(np.int64) * self.size + places, return_counts=True)
        word, self.doc = np.divmod(keys, self.size)
        m = 50 + 50 * lengths * docs // total
        self.score = weights[word] * (10 ** 9 * tf // (1000 * tf + 20 * m[self.doc]))
        cells = word * self.windows + self.doc // WINDOW
        self.starts = np.searchsorted(cells, np.arange(len(weights) * self.windows + 1))
        filled = np.flatnonzero(np.diff(self.starts))
        self.peaks = np.zeros(len(weights) * self.windows, np.int64)
        if len(filled):
            self.peaks[filled] = np.maximum.reduceat(self.score, self.starts[filled])
        self.peaks = self.peaks.reshape(len(weights), self.windows)
        self.counts = np.diff(self.starts[::self.windows])

    def search(self, query: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids) merged with this block's best documents for the query."""
        query = query[self.counts[query] > 0]
        is_short = self.counts[query] * SHORT <= self.size
        sums = np.zeros(self.windows * WINDOW, np.int64)
        for word in query[is_short]:
            entries = slice(self.starts[word * self.windows], self.starts[(word + 1) * self.windows])
            sums[self.doc[entries]] += self.score[entries]
        frequent = query[~is_short]
        bounds = sums.reshape(self.windows, WINDOW).max(axis=1) + self.peaks[frequent].sum(axis=0)
        floor = best[0][-1] if len(best[0]) == TOP else 1
        if len(frequent) and np.count_nonzero(sums) >= TOP:  # the sums alone already promise this much
            floor = max(floor, np.partition(sums, -TOP)[-TOP])
        for window in np.flatnonzero(bounds):
            if bounds[window] < floor:
                continue
            first = window * WINDOW
            scores = sums[first:first + WINDOW].copy()
            for cell in frequent * self.windows + window:
                entries = slice(self.starts[cell], self.starts[cell + 1])
                scores[self.doc[entries] - first] += self.score[entries]
            good = np.flatnonzero(scores >= floor)
            if len(good):
                best = highest(np.append(best[0], scores[good]), np.append(best[1], self.ids[first + good]))
                if len(best[0]) == TOP:
                    floor = max(floor, best[0][-1])
        return best


def highest(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:TOP]
    return scores[order], ids[order]


def blocks(batches: Iterable[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Ids, lengths in words, and query words of documents with a word, a bounded number at a time.

    A document of more than ``BLOCK_WORDS`` query words makes a block by itself.
    """
    ids, lengths, found, held = [], [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            tokens = words(text.as_py())
            if not tokens:
                continue
            known = np.fromiter(map(vocabulary.get, tokens, repeat(-1)), np.int32, len(tokens))
            found.append(known[known >= 0])
            ids.append(NO_ID if key.as_py() is None else key.as_py())
            lengths.append(len(tokens))
            held += len(found[-1])
            if held >= BLOCK_WORDS or len(ids) == 64 * WINDOW:
                yield np.array(ids), np.array(lengths), found
                ids, lengths, found, held = [], [], [], 0
    if ids:
        yield np.array(ids), np.array(lengths), found


def counts(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a word, their words, and the documents that hold each word of the vocabulary."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary) + 2, np.int64)
        for _, lengths, found in blocks(batches, vocabulary):
            sums[-2:] += len(lengths), lengths.sum()
            for known in found:
                sums[np.unique(known)] += 1
        yield pa.RecordBatch.from_pydict({"word": np.flatnonzero(sums), "n": sums[sums > 0]})

    sums = np.zeros(len(vocabulary) + 2, np.int64)
    for word, n in texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        sums[word] = n
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def word_weights(docs: int, holding: Iterable[int]) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def best_documents(batches: Iterable[pa.RecordBatch], vocabulary: dict[bytes, int], items: list[np.ndarray],
                   weights: np.ndarray, docs: int, total: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scores and ids of each item's best documents in ``batches``; an item is its words' places."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
    for ids, lengths, found in blocks(batches, vocabulary):
        index = Index(ids, lengths, found, weights, docs, total)
        best = [index.search(item, before) for item, before in zip(items, best)]
    return best


def search_together(texts: DataFrame, queries: list[tuple[int | None, set[bytes]]]) -> DataFrame:
    """``(item_id, doc_id, score)``: the best documents of each task for every query."""
    vocabulary = {word: place for place, word in enumerate(sorted(set().union(*(found for _, found in queries))))}
    docs, total, holding = counts(texts, vocabulary)
    weights = word_weights(docs, holding)
    items = [np.array(sorted(map(vocabulary.get, found)), np.int64) for _, found in queries]
    names = pa.array([name for name, _ in queries], pa.int64())

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = best_documents(batches, vocabulary, items, weights, docs, total)
        owner = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        ids = np.concatenate([ids for _, ids in best])
        yield pa.RecordBatch.from_pydict({"item_id": names.take(pa.array(owner)), "doc_id": pa.array(ids, mask=ids == NO_ID),
                                          "score": np.concatenate([scores for scores, _ in best])})

    return texts.mapInArrow(ranked, "item_id long, doc_id long, score long")


def query_groups(queries: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Queries with words, in groups of about ``QUERY_WORDS`` words; rows of one id are one query."""
    merged = queries.groupBy(queries["item_id"].cast("long").alias("item_id")).agg(
        F.array_join(F.collect_list(queries["text"]), " ").alias("text"))
    group, held = [], 0
    for item_id, text in merged.toLocalIterator():
        if found := set(words(text.encode())):
            group.append((item_id, found))
            held += len(found)
            if held >= QUERY_WORDS:
                yield group
                group, held = [], 0
    if group:
        yield group


def search(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``TOP`` documents of each query with a score above 0.

    Equal scores are ranked by ascending ``doc_id``; a document without an id comes last among
    them. Repeated rows are documents of their own. Null texts and texts without words are never
    found; queries without words, or an empty ``docs``, have no rows. Whole texts count, of any
    length.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"))
    found = [stored(search_together(texts, group), "lexical-search") for group in query_groups(queries)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return top_k_per_group(union_all(found), ["item_id"], order, TOP).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item by their words: where a leak would show first."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
