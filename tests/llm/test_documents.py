"""Document operators against brute force on small odd rows."""

from __future__ import annotations

import os
import random
import re
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import language, licence_texts, licences, mixing, near_duplicates, packing, quality, repeats

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((rows[i][0], len(rows[i][1]), least[g]) for i, g in enumerate(group))
    got = near_duplicates.classes(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want


def test_a_family_of_edited_copies_is_joined_by_few_comparisons(spark, monkeypatch):
    rng, base = random.Random(5), prose(7, 150).split()
    copies = []
    for i in range(200):
        words = list(base)
        for place in rng.sample(range(150), 1 + i % 4):
            words[place] = f"edit{i}"
        copies.append((i, " ".join(words)))
    sets, group = [shingles(text) for _, text in copies], list(range(200))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    compared, verified = [], near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, sets: (
        compared.append(pairs.distinct().count()), verified(pairs, sets))[1])
    got = near_duplicates.classes(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(got, key=lambda r: r.doc_id)] == group
    assert sum(compared) < 10 * len(copies), compared


def test_one_document_of_each_class_stays(docs):
    left = near_duplicates.one_of_each_class(docs)
    assert left.schema == docs.schema
    ids = [r.doc_id for r in left.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 5, 6, 8} <= set(ids) and not {1, 2, 9} & set(ids)


def test_different_texts_without_an_id_all_stay(spark, texts):
    rows = [(None, texts[20]), (None, texts[21]), (None, texts[21]), (1, texts[22])]
    left = near_duplicates.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.text for r in left) == Counter(texts[20:23])


def test_repeated_strings_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(d[i:i + 400] for _, d in rows for i in range(len(d) - 399))
    want = []
    for doc_id, data in rows:
        gone = {j for i in range(len(data) - 399) if seen[data[i:i + 400]] > 1 for j in range(i, i + 400)}
        want.append((doc_id, bytes(b for i, b in enumerate(data) if i not in gone)))
    got = [(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs).select("row.doc_id", "kept").collect()]
    assert Counter(got) == Counter(want)
    cut = repeats.unrepeated_documents(docs)
    assert cut.columns == docs.columns and cut.filter("char_length(text) != n_chars").count() == 0


def test_an_anchor_of_many_segments_is_not_indexed_in_one_task(spark, texts, monkeypatch):
    passage, own = texts[3][:600], texts[12]
    data = [f"{own[900 * i:900 * i + 400]} {passage[20 * (i % 3):]} {own[900 * i + 400:900 * i + 900]}" for i in range(12)]
    index = repeats.indexed_repeats

    def bounded(docs, wanted, spell):
        assert wanted.groupBy("anchor").agg(F.sum(F.col("windows") + 399).alias("size")).filter("size > 3000").isEmpty()
        return index(docs, wanted, spell)

    monkeypatch.setattr(repeats, "INDEX_BYTES", 3000)
    monkeypatch.setattr(repeats, "indexed_repeats", bounded)
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    gone = [{j for i in range(len(d) - 399) if seen[d[i:i + 400]] > 1 for j in range(i, i + 400)} for d in data]
    got = repeats.without_repeats(spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")).collect()
    assert {r.row.doc_id: bytes(r.kept).decode() for r in got} == {
        n: "".join(c for i, c in enumerate(d) if i not in gone[n]) for n, d in enumerate(data)}


def test_a_cut_inside_a_character_removes_all_of_it(spark, texts):
    # U+0100 and U+0140 differ in their first byte only, U+0100 and U+0101 in their last.
    shared = texts[3][:500]
    rows = [(1, "one \u0100" + shared + "\u0100 \ufffd end"), (2, "two \u0140" + shared + "\u0101 end"), (3, None)]
    left = repeats.unrepeated_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {1: "one  \ufffd end", 2: "two  end", 3: None}


def test_the_corpus_pipeline_cuts_every_repeated_passage_of_over_50_words(spark, texts):
    short = " ".join(word[:3] for word in texts[3].split()[:51])  # well under 400 bytes
    some = " ".join(texts[4].split()[:30])
    rows = [(1, f"first {short} one {some} x"), (2, "second\n" + short.replace(" ", "\n", 9) + "\ntwo " + some), (3, None)]
    left = corpus_pipeline.repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id: r.text for r in left} == {1: f"first one {some} x", 2: f"second\ntwo {some}", 3: None}
    long = "é" * 300  # made-up text without spaces
    rows = [(1, f"a{long}b"), (2, f"c{long}d")]
    left = corpus_pipeline.repeated_strings(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id: r.text for r in left} == {1: "ab", 2: "cd"}


def test_statistics_match_their_definition(texts):
    for text in texts:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        got = quality.text_statistics(text)
        assert (got[0], got[1], got[4]) == (len(words), sum(map(len, words)), len(repeated))
    assert quality.text_statistics("a #b\n \n\na #b\na $b\na #b")[2:4] == (4, 2)


def test_quality_keeps_prose_and_rejects_symbols(spark, docs, texts):
    noisy = docs.limit(1).withColumn("doc_id", F.lit(900).cast("long")).withColumn(
        "text", F.lit(" ".join(w + "###" for w in texts[20].split())))
    kept = {r.doc_id for r in quality.good_documents(docs.unionByName(noisy)).collect()}
    assert set(range(13, 43)) <= kept and not {5, 6, 7, 8, 11, 900} & kept


def test_a_rare_source_is_judged_by_all_documents_of_its_language(spark, texts):
    words = " ".join(t for t in texts[13:43]).split()
    rows = [(i, " ".join(words[7 * i:7 * i + 80]), "en", "large") for i in range(220)]
    # Made-up junk, alone in its source; and alone in its language.
    noisy = " ".join(w + "###" for w in words[:80])
    rows += [(900, noisy, "en", "rare"), (901, noisy, "fr", "rare"), (902, rows[0][1], "en", "other")]
    kept = {r.doc_id for r in quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert 902 in kept and not {900, 901} & kept


def test_mix_follows_its_targets(docs):
    rows = [tuple(r) for r in mixing.mix(docs, keep=["doc_id"]).select(
        "row.doc_id", "size", "source", "source_size", "target", "repeats").collect()]
    assert Counter((r[0], r[1]) for r in rows) == Counter((r.doc_id, len(WORD.findall(r.text or ""))) for r in docs.collect())
    sizes = {r[2]: r[3] for r in rows}
    total = sum(sizes.values())
    assert sum({r[2]: r[4] for r in rows}.values()) == pytest.approx(total)
    assert all(r[4] <= 3 * r[3] + 1e-6 and r[5] <= 3 for r in rows)
    assert sorted(sizes, key=lambda s: (s is None, s)) == ["a", "b", None]
    again = [tuple(r) for r in mixing.mix(docs, keep=["doc_id"]).select(
        "row.doc_id", "size", "source", "source_size", "target", "repeats").collect()]
    assert Counter(rows) == Counter(again)


def test_mixed_documents_are_those_that_the_mix_takes(docs):
    want = Counter()
    for r in mixing.mix(docs).select("row.*", "repeats").collect():
        want[tuple(r)[:-1]] += r.repeats
    assert Counter(tuple(r) for r in mixing.mixed_documents(docs).collect()) == +want


def test_packing_keeps_every_token_once(docs):
    definition = packing.tokenizer_text()
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.pack(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), definition).collect()
    found: dict = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found.setdefault(piece.doc_id, array("I")))
        found[piece.doc_id].frombytes(bytes(piece.ids))
    for row in docs.filter("doc_id is not null").collect():
        assert list(found[row.doc_id]) == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
    filled: dict = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 2048


def test_the_corpus_pipeline_ends_in_tokens(spark, docs):
    pieces = corpus_pipeline.packed_sequences(spark, docs.filter("doc_id = 8"), "").collect()
    tokenizer = Tokenizer.from_str(packing.tokenizer_text())
    assert [list(array("I", bytes(p.ids))) for p in pieces] == [tokenizer.encode("one two", add_special_tokens=False).ids + [1]]


def test_word_cache_agrees_with_the_tokenizer():
    words = packing.word_tokens(packing.tokenizer_text())
    for text in ["It's O'Clock, isn't IT?", "x,y. a., b!!", "<|endoftext|> <|ENDOFTEXT|>", "ΣΑΣ İz é̀ ñ b", " a  b\tc\r\n", "1234 a1b2"]:
        assert words.of(text) == array("I", words.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def test_licences_are_found_however_they_are_written(spark):
    mit = licence_texts.MIT.upper().replace("\n", "  \n").replace('"', "'")
    rows = [(1, f"Copyright (c) 2020 Some Body\n\n{mit}"), (2, "Some text.\nReleased under the MIT Licence\nmore"),
            (3, "It mentions that it was released under the MIT License."), (4, None), (5, "")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "MIT")}
    assert all(re.search(licences.MARKERS, text.lower()) for _, text in licence_texts.KNOWN)


def test_full_licences_are_found_inside_longer_texts(spark):
    full = [(name, text) for name, text in licence_texts.KNOWN if len(text) > 500]
    rows = [(i, f"{name} License\n\nCopyright (c) 2020 Some Body\n\n{text}\n\nMore text.") for i, (name, text) in enumerate(full)]
    rows += [(100, f"Cut off: {licence_texts.MIT[:300]} {licence_texts.MIT.replace(chr(10), ' ')} {licence_texts.ISC}"),
             (101, licence_texts.MIT.replace("free of charge", "for a fee"))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(i, name) for i, (name, _) in enumerate(full)] + [(100, "MIT"), (100, "ISC")]
    assert Counter((r.doc_id, r.licence) for r in found) == Counter(want)
    assert {"Apache-2.0", "GPL-3.0-only", "CC-BY-4.0", "CC-BY-SA-4.0"} <= {name for name, _ in full}


def test_language_is_right_on_held_out_documents(spark, medium_dir):
    got = language.document_languages(spark, medium_dir)
    lang = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).select("doc_id", F.col("lang").alias("truth"))
    right, scores = got.filter("held_out").join(lang, "doc_id").agg(
        F.avg((F.col("truth") == F.col("lang_pred")).cast("int")), F.max("score")).first()
    assert right > 0.95 and scores <= 1
    model = language.Model(["en"], language.np.zeros((language.BUCKETS, 1)), language.np.zeros(1))
    assert model.predict(None) == model.predict("12 !") == model.predict("½ ²") == ("und", 0.0)


def test_copies_of_a_text_come_into_the_training_sample_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 10 ** 6)
    monkeypatch.setattr(language, "train", lambda rows, n: seen.append(len(rows)) or (np.zeros((language.BUCKETS, n)), np.zeros(n)))
    rows = [("the same text", "en")] * 500 + [(prose(i, 20), "en") for i in range(20)]
    language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert seen == [21 - int(21 * language.CALIBRATION_SHARE)]


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    text = "Überlänge 漢字 " * 50
    whole = language.counted_ngrams(text)
    monkeypatch.setattr(language, "PIECE", 7)
    pieces = language.counted_ngrams(text)
    assert max(map(len, language.ngrams(text))) == 7
    assert (whole[0] == pieces[0]).all() and (whole[1] == pieces[1]).all() and whole[1].sum() == len(text)


def test_a_large_class_is_not_compared_with_texts_that_share_a_passage_only(spark):
    # Made-up texts: one class of near copies, and others that share half of their words with it.
    common, own = prose(1, 60), prose(2, 70).split()
    family = [common + " " + " ".join(own[:i] + ["changed"] + own[i + 1:]) for i in range(0, 60, 3)]
    others = [common + " " + prose(50 + i, 65) for i in range(15)]
    rows = list(enumerate(family + others))
    got = {r.doc_id: r.component_id for r in near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 0 if i < len(family) else i for i, _ in rows}


@pytest.mark.parametrize("operator", [
    near_duplicates.classes, near_duplicates.one_of_each_class, repeats.without_repeats, repeats.unrepeated_documents,
    quality.judge, quality.good_documents, mixing.mix, mixing.mixed_documents,
    lambda docs: packing.pack(docs, packing.tokenizer_text()), licences.find_licences, lambda docs: language.identify(docs, language.fit(docs))])
def test_an_empty_table_gives_an_empty_result(no_docs, operator):
    assert operator(no_docs).count() == 0
