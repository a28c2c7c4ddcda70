"""The text operators on small rows made up for the tests, against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crease.llm import (
    decontamination, language_id, language_model, license_scan, line_dedup, pieces, quality_rules, sharding,
    shingle_join, warc,
)

DOCS = "doc_id long, text string, source string, lang string, TEXT_KEY int, shard string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("ban", "der", "fil", "gos", "hum")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    rows = [base, base, base.replace("kaban", "other", 1), prose(2, 80), prose(3, 9000), "", None, "one", "one two",
            "ONE two", "é ñ\n\n x", "... !!!", prose(4, 60) + "\n" + prose(5, 40)]
    return [(i, t, "site" if i % 3 else None, "en", i, "x") for i, t in enumerate(rows)] + [
        (3, prose(2, 80), "site", "en", 3, "x"), (None, base, "site", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def repeated_words(words):
    runs = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)})


def test_rules_measure_what_brute_force_measures(docs, empty, texts):
    rows = quality_rules.rule_ledger(docs).collect()
    got = sorted((r.n_words, r.word_chars, r.n_repeat_words) for r in rows)
    split = [(t or "").split() for _, t, *_ in texts]
    assert got == sorted((len(w), sum(map(len, w)), repeated_words(w)) for w in split)
    assert quality_rules.rule_ledger(empty).count() == 0


def test_ablation_counts_what_each_rule_removes(docs):
    ledger = quality_rules.rule_ledger(docs)
    masks = [r.failed_rules & quality_rules.STANDARD.mask for r in ledger.collect()]
    for row in quality_rules.ablation(ledger, quality_rules.STANDARD).collect():
        bit = 1 << list(quality_rules.RULES).index(row.rule)
        assert (row.failed, row.removed_by_it_alone) == (sum(bool(m & bit) for m in masks), masks.count(bit))


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>" + prose(6, 40)
    pages = [(5, "u5", long), (2, "u2", long), (9, "u9", "short"), (8, "u8", "short"), (1, None, None), (None, "n", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    where = warc.write_archives(df, roll_bytes=300, location=str(tmp_path / "a"))
    rows = warc.read_archives(spark, where).collect()
    assert sorted((str(r.key), r.record_type, r.refers_to, r.payload_bytes) for r in rows) == sorted(
        (str(k), "revisit" if k == 5 else "response", 2 if k == 5 else None, len((h or "").encode())) for k, _, h in pages)
    again = warc.write_archives(df.repartition(5), roll_bytes=300, location=str(tmp_path / "b"))
    names = lambda at: {(r.file, r.sha256) for r in spark.read.parquet(f"{at}/manifest").collect()}
    assert len(names(where)) > 1 and names(where) == names(again)
    assert warc.read_archives(spark, warc.write_archives(df.limit(0))).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark, docs, empty):
    item = prose(50, 40)
    rows = [(1, prose(51, 200) + " " + item.upper() + ". " + prose(52, 30)), (2, prose(53, 300)), (3, None), (4, item[:60]),
            (5, prose(54, 20) + " " + " ".join(item.split()[:-1]) + " changed " + prose(55, 20))]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(7, item), (8, "a b"), (9, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (5, 7)}
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, items).count() == docs.count()
    assert decontamination.find_leaks(empty, items).count() == 0


def test_boilerplate_is_relative_to_the_site(spark, empty):
    rows = [(i, f"menu\nstory {i}", "a") for i in range(10)] + [(i, f"tale {i}\nmenu" if i == 99 else f"tale {i}", "b")
                                                                 for i in range(90, 190)] + [(500, "menu", None), (501, None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(df).collect()}
    assert got[3] == "story 3" and got[99] == "tale 99\nmenu" and got[500] == "menu" and got[501] is None
    assert len(got) == len(rows) and line_dedup.drop_boilerplate(empty).count() == 0


def test_small_sites_lose_their_menus(spark):
    rows = [(10 * n + i, f"menu\n{prose(10 * n + i, 9)}", f"site {n}") for n in (1, 2, 3, 4) for i in range(n)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: "menu" in r.text for r in got} == {k: k == 10 for k, *_ in rows}


def test_copied_pages_keep_their_text(spark):
    story = [prose(700 + i, 12) for i in range(6)]
    near = lambda i: "\n".join(["menu", *(line + f" changed{i}" if k == i % 6 else line for k, line in enumerate(story))])
    pages = [f"menu\n{prose(800 + i, 30)}" for i in range(200)]
    for copies in (["menu\n" + "\n".join(story)] * 100, [near(i) for i in range(100)]):
        df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(pages + copies)], "doc_id long, text string, source string")
        got = {r.doc_id: r for r in line_dedup.drop_boilerplate(df, dropped="n").collect()}
        assert all((got[i].text, got[i].n) == (t.removeprefix("menu\n"), 1) for i, t in enumerate(pages))
        assert all(got[200 + i].text.removeprefix("menu\n") == t.removeprefix("menu\n") for i, t in enumerate(copies))


def test_model_prefers_text_like_its_training(spark, docs, empty, texts):
    model, counts = language_model.fit(docs.select(docs.text.cast("binary")))
    rows = language_model.score(docs, model, counts).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(len((t or "").split()) + 1 for _, t, *_ in texts)
    assert all(r.n_known == r.n_tokens for r in rows)
    unseen = spark.createDataFrame([(1, prose(1, 120)), (2, " ".join(reversed(prose(1, 120).split())))],
                                   "doc_id long, text string")
    seen, reverse = sorted(language_model.score(unseen, model, counts).collect())
    assert seen.score > reverse.score and abs(seen.base_score - reverse.base_score) < 1e-6
    nothing, none = language_model.fit(empty.select(empty.text.cast("binary")))
    assert {r.n_known for r in language_model.score(docs, nothing, none).collect()} == {0}


def test_model_filter_grows_with_its_training(spark, monkeypatch):
    # Small segments stand for a large corpus.
    monkeypatch.setattr(language_model, "SEGMENT_BITS", 1 << 12)
    draw = random.Random(4)
    lines = [" ".join(f"w{draw.randrange(3000)}" for _ in range(50)) for _ in range(400)]
    train = spark.createDataFrame([(t,) for t in lines + lines], "text string")
    model, counts = language_model.fit(train.select(train.text.cast("binary")))
    assert model.segments * language_model.SEGMENT_BITS >= 12 * 2 * 19000
    shuffled = [" ".join(draw.sample(t.split(), 50)) for t in lines]
    rows = language_model.score(spark.createDataFrame(list(enumerate(lines + shuffled)), "doc_id long, text string"), model, counts)
    score = {r.doc_id: r.score for r in rows.collect()}
    assert all(score[i] > score[400 + i] + 50 for i in range(400))


def test_model_knows_bigrams_seen_once(spark):
    line = " ".join(f"w{i}" for i in range(60))
    model, counts = language_model.fit(spark.createDataFrame([(line.encode(),)], "text binary"))
    rows = [(1, line), (2, " ".join(reversed(line.split())))]
    seen, reverse = sorted(language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), model, counts).collect())
    assert seen.score > reverse.score + 10


def test_pieces_round_trip_and_follow_the_best_path(docs, empty, texts):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = pieces.load_pieces(path)
    encoded = pieces.encode(docs, own)
    assert Counter(r.text for r in pieces.decode(encoded, own).collect()) == Counter(t or "" for _, t, *_ in texts)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for i, piece in enumerate(model.pieces):
        if own.table.get(piece.piece, (None,))[0] == i:
            piece.score = own.table[piece.piece][1]
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    by_key = {i: t for i, t, *_ in texts}
    for row in encoded.where("doc_id IN (1, 4, 10)").collect():
        assert row.piece_ids == library.encode(by_key[row.doc_id])
    assert pieces.encode(empty, own).count() == 0
    one_word = "abcdefghijklmnopqrstuvwxyz" * 4000
    long = pieces.encode(docs.limit(1).withColumn("text", F.lit(one_word)), own, common_words=0).first()
    assert long.piece_ids == library.encode(one_word)
    few = pieces.encode(docs, own, common_words=3)
    assert sorted(r.piece_ids for r in few.collect()) == sorted(r.piece_ids for r in encoded.collect())


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return frozenset(zip(words, words[1:], words[2:])) if len(words) > 2 else frozenset([tuple(words)] if words else [])


def test_components_equal_all_pairs(spark, empty):
    draw = random.Random(8)
    rows = []
    for group in range(12):
        words = prose(group, 70).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(70)] = draw.choice(WORDS)
            rows.append(" ".join(copy))
    rows += [None, "", "a b", "A b", prose(99, 5000)]
    sets = [shingles(t) for t in rows]
    name = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = [low if x == high else x for x in name]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_components(df).collect()}
    assert got == {i: (len(s), name[i]) for i, s in enumerate(sets)}
    assert shingle_join.link_components(empty).count() == 0


def test_sketches_are_shuffled_once_for_both_sides_of_the_pairs(spark, tmp_path):
    path, words = str(tmp_path / "classes"), shingle_join.SKETCH_BITS // 64
    spark.range(8).selectExpr("id AS class", "10L AS n", f"array_repeat(id, {words}) AS bits").write.parquet(path)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pairs = spark.createDataFrame([(1, 1), (0, 7)], "a long, b long")
        near = shingle_join._pass_sketches(pairs, spark.read.parquet(path), 90)
        assert [tuple(r) for r in near.collect()] == [(1, 1)]
        assert "ReusedExchange" in near._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_common_and_rare_shingles_are_both_counted(spark):
    # 300 equal texts and one other, made up for the test: one count needs more than a byte.
    texts = spark.createDataFrame([("a b c",)] * 300 + [("d e f",)], "text string").coalesce(1)
    level = shingle_join._commonness(texts.select(F.col("text").cast("binary")), 3)
    assert sorted(level[level > 0]) == [int(4 * np.log2(2)), int(4 * np.log2(301))]


def test_languages_by_held_out_texts(spark, docs, empty):
    # Invented words from the letters of each language.
    parts = {"en": ["th", "ing", "wh", "sh"], "de": ["sch", "ung", "ei", "ch"], "fr": ["eau", "oi", "ez", "qu"], "es": ["ción", "ll", "ñ", "os"]}
    draw = random.Random(3)
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    train = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 30)] + [(999, None, "en"), (998, "x", None)]
    model = language_id.fit(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    held = spark.createDataFrame([(lang, text(lang)) for lang in parts for _ in range(10)], "truth string, text string")
    assert all(r.truth == r.lang_pred and 0 <= r.score <= 1 for r in language_id.identify(held, model).collect())
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert odd[6] == odd[5] == odd[11] == "und"
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(empty)).collect()} == {"und"}


def test_language_stage_judges_by_what_it_learned(spark, docs):
    unlabelled = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.text for r in unlabelled.collect()) == sorted(
        r.text for r in docs.collect() if r.text and any(map(str.isalpha, r.text)))
    rows = [(i, prose(i, 40), "en") for i in range(60)] + [(100, prose(100, 40), None), (101, "Съешь ещё этих мягких булок", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {*range(60), 100}


def test_shards_are_gapless_and_growth_moves_rows_to_the_new_one(spark, docs, empty):
    rows = sharding.read_shards(spark, sharding.write_shards(docs, shards=3, bucket_bytes=400), docs.schema).collect()
    assert Counter(r.row.text for r in rows) == Counter(r.text for r in docs.collect())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    keys = spark.range(500).select(sharding.shard_of("id", 5, 1).alias("a"), sharding.shard_of("id", 6, 1).alias("b"))
    assert all(r.a == r.b or r.b == 5 for r in keys.collect())
    assert sharding.read_shards(spark, sharding.write_shards(empty), empty.schema).count() == 0


def test_licences_follow_their_sentence_order(spark, empty):
    grant, condition = license_scan.SENTENCES["mit-grant"], license_scan.SENTENCES["mit-condition"]
    rows = [(1, f"Code.\n{grant}:\n\n{condition}."), (2, f"{condition}. {grant}."), (3, None), (5, "No licence here."),
            (4, "Text.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.")]
    got = {r.doc_id: r.licenses for r in
           license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 5: [], 4: ["MIT", "Apache-2.0"]}
    assert license_scan.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("text, licence", [
    ("This project is licensed under the MIT License.", "MIT"),
    ("// SPDX-License-Identifier: MIT\n#include <x>", "MIT"),
    ("# SPDX-License-Identifier: GPL-3.0-or-later\n\ncode", "GPL-3.0"),
    ("Licensed under the GNU GPL v3.", "GPL-3.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
])
def test_common_notices_are_licences(text, licence):
    assert [name for name, _ in license_scan.match_rules(license_scan.sentence_ids(text))] == [licence]


def test_indentation_does_not_hide_a_licence():
    grant = license_scan.SENTENCES["mit-grant"].replace(" ", "\n" + " " * 60 + "*    ")
    ids = license_scan.sentence_ids(f"{grant}:\n\n{license_scan.SENTENCES['mit-condition']}.")
    assert license_scan.match_rules(ids) == [("MIT", "permissive")]


def test_reservations_and_gnu_headers_are_licences():
    def licences(text):
        return license_scan.match_rules(license_scan.sentence_ids(text))

    header = ("# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} "
              "as published by\n# the Free Software Foundation{}\n# either version {} of the License, or (at your option) "
              "any later version.\n#\n# This program is distributed in the hope that it will be useful.")
    gpl = "General Public License"
    for parts, name in (((";", gpl, ";", "2"), "GPL-2.0"), ((":", gpl, ",", "3"), "GPL-3.0"),
                        ((";", f"Lesser {gpl}", ";", "2.1"), "LGPL-2.1"), ((":", f"Affero {gpl}", ",", "3"), "AGPL-3.0")):
        assert licences(header.format(*parts)) == [(name, "copyleft")]
    assert licences("Some text.\nCopyright 2020 Somebody. All rights reserved.\nMore.") == [("All-Rights-Reserved", "reserved")]
    bsd = ". ".join(license_scan.SENTENCES[x] for x in ("reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"))
    assert licences(bsd) == [("BSD-3-Clause", "permissive")]
    assert licences(bsd.rpartition(". ")[0]) == [("BSD-2-Clause", "permissive")]
