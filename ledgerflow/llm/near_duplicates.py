"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of ``PERCENT`` percent
or more; linked documents form classes. The join finds every link between different sets
without comparing all pairs:

1. Documents with equal sets become one set. Sets too few of whose shingles occur elsewhere
   cannot link to any other and leave (a count over each set's shingles of lowest hash tells).
2. In each remaining set, shingles are ordered from rare to frequent. Two sets that link share
   one of their first fifth (the prefix). Sets of one size with the same prefix become a group.
3. Groups meet at the shingles of their prefixes. First each set is verified against one leader,
   which joins large families of copies by few comparisons. Where classes still meet, one set of
   each size and position is verified for all like it. Then only pairs of sets that meet, pass the
   bounds on size and position, and aren't in one class yet are expanded and verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import WORD, read_table, stored, whole_row
from ledgerflow.operators.components import connected_components

PERCENT = 80
WORDS = 5
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                              0x85EBCA77C2B2AE63)]


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, A-Z in lower case. A text of fewer
    words is one shingle; without words there is none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ h[i:i + len(mixed)]) * MIX[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def least_overlap(size):
    """Shingles that a set of this size shares with any set it links to, at least."""
    return (PERCENT * size + 99) // 100


def sampled(size: int) -> tuple[int, int]:
    """How many shingles of lowest hash to count, and how many of them must occur in another set.

    With s(n) = n/5 extra shingles beyond the n - least_overlap(n) that may be missing, two
    linked sets share at least s of the smaller one's size among the counted ones.
    """
    return size - least_overlap(size) + max(1, size // 5), max(1, least_overlap(size) // 5)


def _key(tokens: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def document_sets(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, set_key, n_shingles)`` per row of ``docs``; the key is null for no shingles."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("set_key", pa.int64()), ("n_shingles", pa.int64())])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch.column(2)]
            yield _batch(schema, batch.column(0), batch.column(1), [_key(s) for s in sets], [len(s) for s in sets])

    return docs.select(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]), docs["text"]).mapInArrow(
        keyed, "doc_id long, text_key long, set_key long, n_shingles long")


def shared_counts(docs: DataFrame) -> DataFrame:
    """``(set_key, shared)``: of the set's counted shingles, how many occur in another set.

    A task first settles what its own documents share, so a shingle of very many documents
    sends one row per batch of documents (with no set), not one per document.
    """
    schema = pa.schema([("shingle", pa.int64()), ("set_key", pa.int64()), ("shared", pa.int64())])

    def settle(tokens: np.ndarray, keys: np.ndarray, known: np.ndarray):
        """Which (shingle, set) rows, one per pair, have their shingle in another set as well."""
        order = np.lexsort((keys, tokens))
        tokens, keys, known = tokens[order], keys[order], known[order]
        start = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])) if len(tokens) else np.empty(0, int)
        spread = np.minimum.reduceat(keys, start) != np.maximum.reduceat(keys, start) if len(start) else start > 0
        shared = (spread | np.logical_or.reduceat(known, start)) if len(start) else spread
        return tokens, keys, known, np.repeat(shared, np.diff(np.append(start, len(tokens)))), start

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_key(s): s[:sampled(len(s))[0]] for s in (shingles(t.as_py()) for t in batch.column(0)) if len(s)}
            if not sets:
                continue
            keys = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])
            tokens, keys, _, shared, start = settle(np.concatenate(list(sets.values())).view(np.int64), keys,
                                                    np.zeros(len(keys), bool))
            settled, counts = np.unique(keys[shared], return_counts=True)
            yield _batch(schema, tokens[~shared], keys[~shared], np.zeros((~shared).sum(), np.int64))
            yield _batch(schema, settled, settled, counts)
            marks = tokens[start][shared[start]]
            yield _batch(schema, marks, [None] * len(marks), np.ones(len(marks), np.int64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in shingle order. Those of a batch's last shingle wait for the next batch.
        waiting = schema.empty_table()
        for batch in chain(batches, [None]):
            table = pa.concat_tables([waiting, pa.Table.from_batches([batch])]) if batch else waiting
            tokens = table["shingle"].to_numpy()
            ready = np.searchsorted(tokens, tokens[-1]) if batch and len(tokens) else len(tokens)
            waiting, table = table.slice(ready).combine_chunks(), table.slice(0, ready)
            # A mark counts as another set: it gets a key of its own.
            keys, amount = table["set_key"].fill_null(0).to_numpy(), table["shared"].to_numpy()
            mark = table["set_key"].is_null().to_numpy()
            done = (amount > 0) & ~mark
            _, sets, known, shared, _ = settle(table["shingle"].to_numpy()[~done], keys[~done], mark[~done])
            shared &= ~known
            found, place = np.unique(np.concatenate([sets[shared], keys[done]]), return_inverse=True)
            weights = np.concatenate([np.ones(shared.sum()), amount[done]])
            yield _batch(schema.remove(0), found, np.bincount(place, weights, len(found)).astype(np.int64))

    return (docs.select(docs["text"]).mapInArrow(sent, "shingle long, set_key long, shared long")
                .repartition("shingle").sortWithinPartitions("shingle").mapInArrow(counted, "set_key long, shared long")
                .groupBy("set_key").agg(F.sum("shared").alias("shared")))


def linkable_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(node, size, tokens)`` of the sets that may link to another one."""
    schema = pa.schema([("node", pa.int64()), ("size", pa.int64()), ("tokens", pa.list_(pa.int64()))])
    needed = F.greatest(F.lit(1), F.floor(least_overlap_column(F.col("n_shingles")) / 5))
    chosen = (sets.filter("set_key is not null").groupBy("set_key")
                  .agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.first("n_shingles").alias("n_shingles"))
                  .join(shared_counts(docs), "set_key").filter(F.col("shared") >= needed)
                  .select("one.doc_id", "one.text_key"))
    chosen = stored(chosen, "near-chosen").alias("c")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py()) for text in batch.column(0)]
            yield _batch(schema, [_key(s) for s in found], [len(s) for s in found], [s.view(np.int64) for s in found])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], F.xxhash64(docs["text"]).alias("text_key")).alias("d")
    return texts.join(chosen, F.expr("d.doc_id <=> c.doc_id and d.text_key = c.text_key")).select("d.text") \
                .mapInArrow(hashed, "node long, size long, tokens array<long>")


def prefixes(sets: DataFrame) -> DataFrame:
    """``(node, size, token, place)``: the prefix of each set, without shingles no other set has.

    ``place`` counts from 1 along the set's shingles from rare to frequent.
    """
    every = sets.select("node", "size", F.explode("tokens").alias("token"))
    frequent = every.groupBy("token").agg(F.count("*").alias("sets")).filter("sets > 1")
    own = Window.partitionBy("node")
    return (every.join(frequent, "token")
                 .withColumn("place", F.row_number().over(own.orderBy("sets", "token"))
                             + F.col("size") - F.count("*").over(own))
                 .filter(F.col("place") <= F.col("size") - least_overlap_column(F.col("size")) + 1)
                 .select("node", "size", "token", "place"))


def least_overlap_column(size: Column) -> Column:
    return F.floor((PERCENT * size + 99) / 100)


def _may_link(a: str, b: str) -> Column:
    """Bounds on two sets that meet first at this shingle: their sizes, and what can still follow."""
    left = {name: F.col(f"{a}.{name}") for name in ("size", "place")}
    right = {name: F.col(f"{b}.{name}") for name in ("size", "place")}
    rest = F.least(left["size"] - left["place"], right["size"] - right["place"]) + 1
    return ((100 * F.least(left["size"], right["size"]) >= PERCENT * F.greatest(left["size"], right["size"]))
            & ((100 + PERCENT) * rest >= PERCENT * (left["size"] + right["size"])))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``(a, b)`` whose sets are similar enough, by their whole sets."""
    pairs = stored(pairs.distinct(), "near-pairs")
    # Whole sets are large: those in no pair leave before any is shuffled.
    sets = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    a, b = sets.select(F.col("node").alias("a"), F.col("tokens").alias("x")), sets.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(a, "a").join(b, "b").filter(
        100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def linkable_classes(met: DataFrame, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``met`` whose two classes share enough shingles for a link between members.

    Two sets share no more than all members of their classes taken together. This spares most
    pairs of a large class with other sets, which only have some common passage in common.
    """
    pairs = met.groupBy("class_a", "class_b").agg(F.min(F.ceil(
        PERCENT * (F.col("size_a") + F.col("size_b")) / (100 + PERCENT))).alias("needed"))
    members = pairs.select(F.explode(F.array("class_a", "class_b")).alias("class")).distinct()
    every = sets.join(classes, sets.node == classes.id, "left").select(F.coalesce("component", "node").alias("class"), "tokens")
    unions = stored(every.join(members, "class", "left_semi").select("class", F.explode("tokens").alias("shingle")).distinct(), "near-unions")
    # A pair is compared by the shingles of its smaller class: a large one may have very many partners.
    sizes = unions.groupBy("class").count()
    for side in ("class_a", "class_b"):
        pairs = pairs.join(sizes.select(F.col("class").alias(side), F.struct("count", "class").alias(f"{side}_size")), side)
    ordered = pairs.withColumn("small", F.least("class_a_size", "class_b_size")).filter(F.col("small.count") >= F.col("needed")).select(
        "class_a", "class_b", "needed", F.col("small.class").alias("small"), F.greatest("class_a_size", "class_b_size")["class"].alias("large"))
    common = (ordered.join(unions.withColumnRenamed("class", "small"), "small")
                     .join(unions.withColumnRenamed("class", "large"), ["large", "shingle"], "left_semi")
                     .groupBy("class_a", "class_b", "needed").agg(F.count("*").alias("common")).filter("common >= needed"))
    return met.join(common.select("class_a", "class_b"), ["class_a", "class_b"], "left_semi")


def links(sets: DataFrame) -> DataFrame:
    """``(id, component)`` of the sets that link to another: the class each belongs to."""
    entries = stored(prefixes(sets), "near-prefixes")
    # Sets of one size and prefix form a group, represented by its smallest member.
    same = entries.groupBy("node", "size").agg(F.xxhash64(F.sort_array(F.collect_list("token"))).alias("prefix"))
    groups = stored(same.withColumn("head", F.min("node").over(Window.partitionBy("prefix", "size")))
                        .select("node", "head"), "near-groups")
    grouped = entries.join(groups.filter("node = head"), "node").select("head", "size", "token", "place")

    # At each shingle, the group with fewest rare shingles leads; a group follows the leader it meets most.
    leaders = grouped.groupBy("token").agg(F.min(F.struct("place", "head", "size")).alias("lead"))
    met = (grouped.alias("g").join(leaders.select("token", "lead.*").alias("l"), "token")
                  .filter((F.col("g.head") != F.col("l.head")) & _may_link("g", "l"))
                  .groupBy(F.col("g.head").alias("a"), F.col("l.head").alias("b")).count())
    followed = met.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")
    pairs = followed.unionByName(groups.filter("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")))
    first = stored(verified(pairs, sets), "near-links")
    classes = stored(connected_components(first, "a", "b"), "near-classes")

    # What still meets across classes: class by class first, then the sets themselves.
    placed = entries.join(classes, entries.node == classes.id, "left").select(
        "node", "size", "token", "place", F.coalesce("component", "node").alias("class"))
    mixed = placed.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    placed = stored(placed.join(mixed, "token", "left_semi"), "near-mixed")
    kinds = placed.groupBy("token", "class", "size", "place").agg(F.min("node").alias("one"))
    kind_pairs = kinds.alias("a").join(kinds.alias("b"), F.expr("a.token = b.token and a.class < b.class")) \
                      .filter(_may_link("a", "b")).select(
        F.col("a.token").alias("token"), *[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("class", "size", "place", "one")])
    kind_pairs = stored(linkable_classes(stored(kind_pairs, "near-met"), sets, classes), "near-kinds")

    def linked_classes(pairs: DataFrame) -> DataFrame:
        # One link between two classes is enough: join the classes, not their sets.
        found = verified(pairs, sets)
        for side in "ab":
            named = classes.select(F.col("id").alias(side), F.col("component").alias(f"class_{side}"))
            found = found.join(named, side, "left").withColumn(f"class_{side}", F.coalesce(f"class_{side}", side))
        return found.select("class_a", "class_b").distinct()

    # One set stands for all of its kind at first. Most classes that link are joined by these, so
    # that only the few left apart have all their sets compared.
    tried = stored(linked_classes(kind_pairs.select(F.col("one_a").alias("a"), F.col("one_b").alias("b"))), "near-tried")
    joined = stored(connected_components(tried, "class_a", "class_b"), "near-joined")
    for side in "ab":
        kind_pairs = kind_pairs.join(joined.select(F.col("id").alias(f"class_{side}"), F.col("component").alias(f"joined_{side}")),
                                     f"class_{side}", "left")
    kind_pairs = kind_pairs.filter(F.coalesce("joined_a", "class_a") != F.coalesce("joined_b", "class_b"))
    for side in "ab":
        members = placed.select("token", F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("class", "size", "place")])
        kind_pairs = kind_pairs.join(members, ["token", f"class_{side}", f"size_{side}", f"place_{side}"])
    second = tried.unionByName(linked_classes(kind_pairs.select("a", "b")))
    merged = stored(connected_components(second, "class_a", "class_b"), "near-merged") \
        .select(F.col("id").alias("old"), F.col("component").alias("new"))
    return (classes.unionByName(merged.select(F.col("old").alias("id"), F.col("old").alias("component"))
                                      .join(classes, "id", "left_anti"))
                   .join(merged, F.col("component") == F.col("old"), "left")
                   .select("id", F.coalesce("new", "component").alias("component")))


def classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, class)`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's class, which is the row alone if it
    links with nothing. Texts without words, and null ones, have no shingles and no links.
    Repeated rows are in one class; a null id counts as no id. ``class`` names the class even
    if none of its rows has an id.
    """
    docs = docs.select(docs["doc_id"], docs["text"])
    found = stored(document_sets(docs), "near-documents")
    sets = stored(linkable_sets(docs, found), "near-sets")
    joined = links(sets)
    smallest = found.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    placed = smallest.join(joined, smallest.set_key == joined.id, "left").withColumn("class", F.coalesce("component", "set_key"))
    least = placed.groupBy("class").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "class").select("set_key", "component_id", "class")
    return found.join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "class")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate class of every document."""
    return classes(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, that of the smallest id, with its own columns.

    Documents without words are in no class and all stay. Of repeated rows with that id, one stays.
    """
    found = classes(docs)
    first = stored(found.filter("n_shingles > 0").groupBy("class").agg(F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "text_key")).alias("one")).select("one.doc_id", "one.text_key"), "near-first")
    rows = docs.select(whole_row(docs), docs["doc_id"].cast("long").alias("id"), F.xxhash64(docs["text"]).alias("key"),
                       F.coalesce(docs["text"].rlike(WORD), F.lit(False)).alias("worded"))
    chosen = rows.filter("worded").join(first, F.expr("id <=> doc_id and key = text_key")).select("row", "id", "key")
    single = chosen.groupBy("id", "key").agg(F.first("row").alias("row")).select("row.*")
    return single.unionByName(rows.filter("not worded").select("row.*"))
