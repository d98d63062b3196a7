"""Pack tokenized documents into training sequences of several context sizes.

Documents go to the smallest tier (context size) that holds them; longer ones first fill
whole windows of the largest tier. Each tier is packed on its own, longest pieces first, and
what a window still lacks is filled from shorter tiers, cutting one piece to fit if no piece
fits whole. Windows are therefore full, except the last one of a task. Sequences of all tiers
are then dealt into step groups of equal token counts.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.common import read_table

TIERS = (256, 512, 1024, 2048)
# Tokens kept back while more documents arrive, so that windows have pieces to choose from.
POOL_TOKENS = 2_000_000
# Words remembered by a Python worker's tokenizer cache, the first ones it meets (about 100 MB).
CACHE_WORDS = 600_000
STEP_TOKENS = 1 << 20

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, tier int, step_group long")


class WordTokens(dict):
    """Token ids (little-endian 32-bit) per word. The tokenizer never joins text across white
    space, so a text's ids are those of its words in a row."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            # Letters only: lower-casing is all the tokenizer does before it looks up merges.
            lower = word.lower()
            ids = self.get(lower) or array("I", [t.id for t in self.tokenizer.model.tokenize(lower)]).tobytes()
        elif word[-1:] in (",", ".") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < CACHE_WORDS:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One cache per Python worker, kept from task to task."""
    return WordTokens(Tokenizer.from_str(tokenizer_json))


class Packer:
    """Packs the pieces of one task. A piece is ``(length, order, doc_id, start, ids, doc_tokens)``."""

    def __init__(self, tiers: tuple[int, ...], task: int):
        self.tiers, self.task = sorted(tiers), task
        self.pool: list[tuple] = []
        self.tokens = self.sequences = self.order = self.dealt = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Whole windows of a long document go out at once; the rest waits in the pool."""
        total, most = len(ids) // 4, self.tiers[-1]
        for start in range(0, total, most):
            piece = (min(most, total - start), self.order, doc_id, start, ids[4 * start:4 * (start + most)], total)
            self.order += 1
            if piece[0] == most:
                yield from self.window(most, [piece])
            else:
                insort(self.pool, piece)
                self.tokens += piece[0]

    def pack(self, down_to: int = 0) -> Iterator[tuple]:
        """Fill windows, longest pieces first, until at most ``down_to`` tokens wait."""
        while self.tokens > down_to:
            first = self.pool.pop()
            tier = self.tiers[bisect_right(self.tiers, first[0] - 1)]
            held, room = [first], tier - first[0]
            while room and self.pool:
                at = bisect_right(self.pool, (room, float("inf"))) - 1
                if at >= 0:
                    piece = self.pool.pop(at)
                else:  # nothing fits whole: cut the shortest
                    length, order, doc_id, start, ids, total = self.pool.pop(0)
                    piece = (room, order, doc_id, start, ids[:4 * room], total)
                    self.order += 1
                    insort(self.pool, (length - room, self.order, doc_id, start + room, ids[4 * room:], total))
                held.append(piece)
                room -= piece[0]
            self.tokens -= tier - room
            yield from self.window(tier, held)

    def window(self, tier: int, held: list[tuple]) -> Iterator[tuple]:
        sequence, group, offset = self.task << 33 | self.sequences, self.task << 33 | self.dealt // STEP_TOKENS, 0
        self.sequences += 1
        self.dealt += tier
        for length, _, doc_id, start, ids, total in held:
            yield doc_id, start, length, ids, total, sequence, offset, tier, group
            offset += length


def pack(docs: DataFrame, tokenizer_json: str, end_token: int = 1, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pieces of token sequences: every token of every document, in exactly one piece.

    ``ids`` holds a piece's tokens as little-endian unsigned 32-bit numbers; ``tier`` is its
    sequence's context size and ``step_group`` a set of sequences of equal token count. A
    document is its text's tokens and ``end_token``; a null or empty text is just that token.
    Other columns are ignored; repeated rows are packed as often as they occur. Each task packs
    the documents of its own input split, so nothing is shuffled and a lost task is redone alone.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_json)
        packer, end = Packer(tiers, TaskContext.get().partitionId()), array("I", [end_token]).tobytes()

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += packer.add(doc_id, words.of(text.as_py() or "") + end)
                if packer.tokens > POOL_TOKENS:
                    rows += packer.pack(POOL_TOKENS // 2)
                if len(rows) >= 5000:
                    yield out(rows)
                    rows = []
        rows += packer.pack()
        if rows:
            yield out(rows)

    names = [part.split()[0] for part in SCHEMA.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[part.split()[1]] for part in SCHEMA.split(", ")]
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(packed, SCHEMA)


def tokenizer_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Definition of a public tokenizer; the folder defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences, with a checksum in place of each piece's tokens."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_text())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group")
