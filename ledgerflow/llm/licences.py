"""Find licence texts by canonical digest.

A text and the known licences are brought to one canonical form (case, punctuation, copyright
lines and equivalent spellings no longer matter) and joined on its SHA-256 digest. A full licence
is found anywhere in a text and however it is laid out: where its opening words stand, as much
text as it has is compared. A short notice must be a line, a paragraph or the whole text, so
nothing is found that merely mentions a licence. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table
from ledgerflow.llm.licence_texts import KNOWN

# Spellings that mean the same, as (pattern, canonical form); texts are lower case by then.
SPELLINGS = [("licen[cs]e", "license"), ("non-?infringement", "noninfringement"),
             ("merchantibility", "merchantability"), ("©|\\(c\\)", "copyright"), ("https?://", "")]
# Every known text has one of these words, so other texts need no canonical form.
MARKERS = "licen[cs]e|permission|redistribution"
# Known texts of more words than this are looked for anywhere in a text, by so many opening words.
NOTICE_WORDS, OPENING_WORDS = 40, 8
COPYRIGHT_LINE = r"(?m)^[\W_]*copyright\s+(copyright|\d{4}|by|holders?:).*$|^[\W_]*all rights reserved\W*$"


def canonical(text: Column) -> Column:
    """Lower-case words of letters and digits, one space apart, without copyright lines."""
    text = F.lower(text)
    for pattern, same in SPELLINGS:
        text = F.regexp_replace(text, pattern, same)
    return F.trim(F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, " "), r"[^\p{L}\p{N}]+", " "))


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """``(digest, licence, full, opening, size)``: a row per known text, made from constants.

    ``full`` tells licences from notices; ``size`` counts the characters of the canonical text.
    """
    texts = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in known])
    words = F.split("text", " ")
    return (spark.range(1).select(F.explode(texts).alias("k")).select("k.licence", canonical(F.col("k.text")).alias("text"))
                 .select(F.sha2("text", 256).alias("digest"), "licence", (F.size(words) > NOTICE_WORDS).alias("full"),
                         F.array_join(F.slice(words, 1, OPENING_WORDS), " ").alias("opening"), F.length("text").alias("size"))
                 .distinct())


def find_licences(docs: DataFrame, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """``(doc_id, part, licence)``: each known licence found in ``docs``.

    Full licences are looked for in a document's whole text (part 0), once for each place where
    they stand. Notices are looked up as the whole text, as each of its paragraphs (blocks
    between blank lines) and as each of its lines, numbered from 1 in that order. Null and empty
    texts match nothing; a repeated row reports its licences again. The known digests are a
    fixed table of a few rows, so they are broadcast and the documents are never shuffled.
    """
    digests = known_digests(docs.sparkSession, known)
    text = docs["text"]
    marked = docs.filter(F.lower(text).rlike(MARKERS))
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"))
    notices = marked.select(docs["doc_id"], F.posexplode(parts).alias("part", "text")) \
                    .filter(F.lower("text").rlike(MARKERS)).withColumn("digest", F.sha2(canonical(F.col("text")), 256)) \
                    .join(F.broadcast(digests.filter("not full")), "digest").select("doc_id", "part", "licence")

    whole = marked.select(docs["doc_id"], canonical(text).alias("text"))
    # Matched by looking ahead, so that a text that breaks off doesn't hide one that begins inside it.
    places = F.expr("regexp_extract_all(text, concat('\\\\b(?=(', opening, '.{', size - length(opening), '})(?: |$))'), 1)")
    full = whole.join(F.broadcast(digests.filter("full")), F.expr("contains(text, opening)")) \
                .select("doc_id", "licence", "digest", F.explode(places).alias("found")) \
                .filter(F.sha2("found", 256) == F.col("digest")).select("doc_id", F.lit(0).alias("part"), "licence")
    return notices.unionByName(full)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text or notice in the documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
