"""Remove long byte strings that occur more than once in the corpus.

Every string of ``LENGTH`` bytes (a window) has an anchor: its 32-byte piece of smallest hash.
Equal windows have equal anchors, so windows only meet others of their anchor. Neighbouring
windows with one anchor form a segment, and only a segment's digest is shuffled at first: equal
segments are repeated as a whole. Where an anchor has several different segments, their bytes
are fetched and indexed: the suffixes in order give the Burrows-Wheeler transform, matches with
the neighbouring suffix are measured at the ends of its runs only, and all other match lengths
follow by counting down along the text. Windows matched in full are repeated. An anchor with more
bytes than one index takes has its windows counted by their own hashes instead, over all tasks.

Passages can also be found by their words: each word is then spelled with ``WORD_BYTES`` bytes at
least, so that every passage of over 50 words fills a window, however short its words are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerflow.llm.common import WORD, read_table, stored, whole_row

LENGTH = 400
PIECE = 32
# What a word and the space after it take at least in a text spelled by words.
WORD_BYTES = LENGTH // 50
# Text indexed at once in a task, which goes through its anchors in turn; no anchor there has more.
INDEX_BYTES = 4_000_000
# Ends each segment in the index; no UTF-8 text has this byte.
SEPARATOR = 255


def as_written(text: str | None) -> bytes:
    return (text or "").encode()


def by_words(text: str | None) -> bytes:
    """The words of a text, one space apart, short ones filled up with spaces."""
    return b"".join([word.ljust(WORD_BYTES - 1) + b" " for word in (text or "").encode().split()])


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``PIECE`` bytes from each position, by joining halves."""
    h, width, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < PIECE:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:done - width], values[width - done:]) if done < width else values


def text_segments(data: bytes) -> list[tuple[int, int, int, bool]]:
    """Anchor, first window and number of windows of each segment of a text, and whether the
    anchor occurs in the segment more than once, so that its own windows may be equal."""
    if len(data) < LENGTH:
        return []
    pieces, width = piece_hashes(np.frombuffer(data, np.uint8)), LENGTH - PIECE + 1
    anchors = sliding_min(pieces, width)
    start = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    windows = np.diff(np.append(start, len(anchors)))
    return [(a, s, w, np.count_nonzero(pieces[s:s + w + width - 1] == a) > 1)
            for a, s, w in zip(anchors[start], start.tolist(), windows.tolist())]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order, by sorting on twice as many bytes each time."""
    n = len(text)
    key = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        key = key[:-width] << np.uint64(8 * width) | key[width:]
    order = np.argsort(key[:n]).astype(np.int32)
    key = key[order]
    first = np.append(True, key[1:] != key[:-1])
    del key
    slots, width = np.arange(n, dtype=np.int32), 8
    rank = np.empty(n + 1, np.int32)
    rank[order], rank[n] = np.maximum.accumulate(np.where(first, slots, np.int32(0))), -1
    while True:
        tied = ~(first & np.append(first[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order
        at = order[slots]
        pair = rank[at].astype(np.int64)
        pair <<= 32
        pair |= rank[np.minimum(at + width, n)] + 1
        by = np.argsort(pair)
        at, pair = at[by], pair[by]
        del by
        order[slots] = at
        first = np.append(True, pair[1:] != pair[:-1])
        del pair
        rank[at] = np.maximum.accumulate(np.where(first, slots, np.int32(0)))
        width *= 2


def match_lengths(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before it.

    Within a run of the transform (equal bytes before neighbouring suffixes) the length is one
    less than at the text position before, so only the first suffix of each run is compared.
    """
    before = text[order - 1]
    heads = np.flatnonzero((before[1:] != before[:-1]) | (order[1:] == 0) | (order[:-1] == 0)) + 1
    a, b, length = order[heads], order[heads - 1], np.zeros(len(heads), np.int64)
    room = len(text) - np.maximum(a, b)
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    live = np.arange(len(heads))
    while len(live):
        x, y = a[live] + length[live], b[live] + length[live]
        differ = words[x] != words[y]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), 8)
        length[live] += same
        live = live[(same == 8) & (length[live] < room[live])]
    length = np.minimum(length, room)
    along = np.full(len(text), -1, np.int32)
    along[a] = length + a
    along[order[0]] = order[0]
    lengths = np.maximum.accumulate(along) - np.arange(len(text), dtype=np.int32)
    return np.maximum(lengths, 0)[order]


def repeated_windows(segments: list[bytes]) -> np.ndarray:
    """For the segments one after another, each with a separator: which windows occur twice."""
    text = np.frombuffer(b"".join(part + bytes([SEPARATOR]) for part in segments), np.uint8)
    order = suffix_order(text)
    # A match may run on into the next segment, but only windows inside one are asked about.
    long = np.flatnonzero(match_lengths(text, order) >= LENGTH)
    found = np.zeros(len(text), bool)
    found[order[long]] = found[order[long - 1]] = True
    inside = np.concatenate([np.arange(len(part) + 1) <= len(part) - LENGTH for part in segments])
    return found & inside


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]


def corpus_segments(docs: DataFrame, spell: Callable[[str | None], bytes]) -> DataFrame:
    """``(doc_id, text_key, anchor, digest, start, windows, inner)`` of every segment of every text."""
    names = ["doc_id", "text_key", "anchor", "digest", "start", "windows", "inner"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = memoryview(spell(text.as_py()))
                rows += [(doc_id, key, int(anchor) - (1 << 63), xxhash.xxh3_64_intdigest(data[s:s + w + LENGTH - 1]) - (1 << 63),
                          s, w, int(several)) for anchor, s, w, several in text_segments(data)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]), docs["text"]).mapInArrow(
        found, ", ".join(f"{name} long" for name in names))


def segment_bytes(docs: DataFrame, wanted: DataFrame, spell: Callable[[str | None], bytes]) -> DataFrame:
    """``(anchor, digest, data)`` of the segments of ``wanted``."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column(0), batch.column(1).to_pylist()):
                data = spell(text.as_py())
                rows += [(p["anchor"], p["digest"], data[p["start"]:p["start"] + p["windows"] + LENGTH - 1]) for p in parts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                                                 ["anchor", "digest", "data"])

    parts = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "digest", "start", "windows")).alias("parts"))
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], F.xxhash64(docs["text"]).alias("text_key"))
    return (texts.alias("d").join(parts.alias("p"), F.expr("d.doc_id <=> p.doc_id and d.text_key = p.text_key"))
                 .select("d.text", "p.parts").mapInArrow(fetch, "anchor long, digest long, data binary"))


def indexed_repeats(docs: DataFrame, wanted: DataFrame, spell: Callable[[str | None], bytes]) -> DataFrame:
    """``(digest, low, high)``: repeated windows, as ranges within the segments of ``wanted``."""
    def ranges(segments: dict[int, bytes]) -> pa.RecordBatch:
        low, high = _runs(repeated_windows(list(segments.values())))
        begins = np.cumsum([0] + [len(data) + 1 for data in segments.values()])
        of = np.searchsorted(begins, low, side="right") - 1
        return pa.RecordBatch.from_arrays([pa.array(np.array(list(segments), np.int64)[of]), pa.array(low - begins[of]),
                                           pa.array(high - begins[of])], ["digest", "low", "high"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = {}, 0, None
        for batch in batches:
            for anchor, digest, data in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= INDEX_BYTES and anchor != last:
                    yield ranges(held)
                    held, size = {}, 0
                if digest not in held:
                    held[digest] = data
                    size += len(data)
                last = anchor
        if held:
            yield ranges(held)

    return segment_bytes(docs, wanted, spell).repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(index, "digest long, low long, high long")


def counted_repeats(docs: DataFrame, wanted: DataFrame, spell: Callable[[str | None], bytes]) -> DataFrame:
    """The same as ``indexed_repeats``, by counting the hash of every window: no task needs all of an anchor."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                view, windows = memoryview(data), len(data) - LENGTH + 1
                found = np.fromiter((xxhash.xxh3_64_intdigest(view[i:i + LENGTH]) for i in range(windows)), np.uint64, windows)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(windows, digest)),
                                                  pa.array(np.arange(windows))], ["window", "digest", "at"])

    windows = stored(segment_bytes(docs, wanted, spell).select("digest", "data").mapInArrow(
        hashed, "window long, digest long, at long"), "repeats-windows").withColumn("share", F.expr("cast(pmod(digest, 64) as int)"))
    # A window in very many segments is looked up in 64 shares, of which it has those whose bits are set.
    repeated = windows.groupBy("window").agg(F.count("*").alias("times"), F.expr("bit_or(shiftleft(1L, share))").alias("shares")) \
                      .filter("times > 1").select("window", F.explode(F.expr("filter(sequence(0, 63), s -> getbit(shares, s) = 1)")).alias("share"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy("at"))
    return windows.join(repeated, ["window", "share"]).withColumn("run", F.col("at") - place).groupBy("digest", "run").agg(
        F.min("at").alias("low"), (F.max("at") + 1).alias("high")).select("digest", "low", "high")


def repeated_spans(docs: DataFrame, spell: Callable[[str | None], bytes] = as_written) -> DataFrame:
    """``(text_key, spans)``: the byte ranges of each text, as spelled, that lie in repeated strings, in order."""
    segments = stored(corpus_segments(docs, spell), "repeats-segments")
    kinds = stored(segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("times"), F.max("inner").alias("inner"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("one")), "repeats-kinds")
    several = stored(kinds.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.max("inner").alias("inner"), F.sum(F.col("one.windows") + LENGTH - 1).alias("size"))
        .filter("kinds > 1 or inner = 1").select("anchor", (F.col("size") > INDEX_BYTES).alias("large")), "repeats-anchors")
    wanted = kinds.join(several, "anchor").select(kinds["anchor"], "digest", "one.*", "large")
    found = indexed_repeats(docs, wanted.filter("not large"), spell)
    if not several.filter("large").isEmpty():
        found = found.unionByName(counted_repeats(docs, wanted.filter("large"), spell))
    found = found.join(kinds.filter("times > 1").select("digest"), "digest", "left_anti")
    whole = kinds.filter("times > 1").select("digest", F.lit(0).cast("long").alias("low"), F.col("one.windows").alias("high"))
    places = segments.select("text_key", "digest", "start").distinct().join(stored(found.unionByName(whole), "repeats-found"), "digest")
    ranges = places.select("text_key", (F.col("start") + F.col("low")).alias("start"),
                           (F.col("start") + F.col("high") + LENGTH - 1).alias("end"))
    # Ranges that touch or overlap become one.
    along = Window.partitionBy("text_key").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("span", F.sum("new").over(along))
    return (apart.groupBy("text_key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                 .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def _with_spans(docs: DataFrame, spell: Callable[[str | None], bytes] = as_written) -> DataFrame:
    """``row`` (the input's columns) and its repeated ``spans``, per row."""
    spans = repeated_spans(docs.select(docs["doc_id"], docs["text"]), spell)
    rows = docs.select(whole_row(docs), F.xxhash64(docs["text"]).alias("text_key"))
    return rows.join(spans, "text_key", "left").select(
        "row", F.coalesce("spans", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (the input's columns), ``spans`` (removed byte ranges) and ``kept`` (other bytes), per row.

    A null text counts as empty, and texts shorter than ``LENGTH`` bytes stay whole. All copies
    of a repeated string go, the first too; repeated rows and a text's own repeats count.
    """
    joined = _with_spans(docs).withColumn("data", F.encode(F.coalesce("row.text", F.lit("")), "UTF-8"))
    return joined.select("row", "spans", _rest("data", "spans").alias("kept"), F.octet_length("data").cast("long").alias("n_bytes"))


def _rest(data: str, spans: str) -> Column:
    """The bytes before, between and after the spans."""
    return F.when(F.size(spans) == 0, F.col(data)).otherwise(F.expr(f"""
        aggregate({spans}, struct(cast('' as binary) as kept, 0L as at),
                  (done, s) -> struct(concat(done.kept, substring({data}, cast(done.at + 1 as int), cast(s.start - done.at as int))) as kept, s.end as at),
                  done -> concat(done.kept, substring({data}, cast(done.at + 1 as int))))"""))


def _outside(data: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text between the byte ranges; characters that a range takes only in part go whole."""
    return "".join(data[a:b].decode(errors="ignore") for a, b in zip([0, *ends], [*starts, len(data)]))


def _in_text(data: bytes, places: np.ndarray) -> np.ndarray:
    """Places in a text spelled by words as places in the text; those after a word are where the next begins."""
    words = [match.span() for match in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    begin, end = np.array([*words, (len(data), len(data))]).T
    spelled = np.append(0, np.cumsum(np.maximum(end - begin + 1, WORD_BYTES)[:-1]))
    word = np.searchsorted(spelled, places, side="right") - 1
    within = places - spelled[word]
    return np.where(within < (end - begin)[word], begin[word] + within, begin[np.minimum(word + 1, len(words))])


@F.pandas_udf(StringType())
def _text_outside(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([_outside(text.encode(), a, b) if len(a) else text for text, a, b in zip(texts, starts, ends)], dtype=object)


@F.pandas_udf(StringType())
def _words_outside(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    def rest(text: str | None, starts: np.ndarray, ends: np.ndarray) -> str | None:
        if not len(starts):
            return text
        data = text.encode()
        return _outside(data, _in_text(data, starts), _in_text(data, ends))

    return pd.Series(list(map(rest, texts, starts, ends)), dtype=object)


def unrepeated_documents(docs: DataFrame, spell: Callable[[str | None], bytes] = as_written) -> DataFrame:
    """``docs`` with repeated strings cut from the text; a document left without words goes.

    Spelled ``by_words``, every repeated passage of over 50 words counts as well, and white space
    between words counts as one space. A character that a cut leaves incomplete goes too, and
    ``n_chars``, if there, is counted anew.
    """
    outside = _words_outside if spell is by_words else _text_outside
    done = _with_spans(docs, spell).select("row", (F.size("spans") > 0).alias("cut"),
                                           outside("row.text", "spans.start", "spans.end").alias("rest"))
    done = done.filter(~F.col("cut") | F.col("rest").rlike(WORD))
    columns = {name: F.col(f"row.`{name}`") for name in docs.columns} | {"text": F.col("rest")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("rest").cast(docs.schema["n_chars"].dataType)
    return done.select(*[column.alias(name) for name, column in columns.items()])


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in repeated strings, a checksum of the other bytes, and their text."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), _text_outside("row.text", "spans.start", "spans.end").alias("text"))
