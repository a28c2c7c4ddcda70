"""Operators on random rows made up for the tests, against the same rule in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crease.llm import decontamination, language_model, line_dedup

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("ratio", [0.02, 0.3])
def test_dropped_lines_are_those_common_on_their_site(spark, ratio):
    draw = random.Random(11)
    menu = ["home about", " log in ", "all rights", "", "\t"]
    rows = []
    for i in range(120):
        own = [f"story {i} part {k} " + "word " * draw.randrange(6) for k in range(draw.randrange(5))]
        lines = own + draw.sample(menu, draw.randrange(len(menu)))
        draw.shuffle(lines)
        rows.append((i, "\n".join(lines), draw.choice(["a", "a", "b", None])))
    rows += [(200 + i, rows[3][1], rows[3][2]) for i in range(9)] + [(300, None, "a"), (301, "", "b")]

    def keys(text):
        return tuple(dict.fromkeys(line.strip(" ") for line in text.split("\n") if SPACE.search(line)))

    pages = defaultdict(set)
    for _, text, site in rows:
        if text is not None and site:
            pages[site].add(keys(text))
    common = {site: {line for line, n in Counter(line for page in own for line in page).items()
                     if n > 1 and n > ratio * len(own)} for site, own in pages.items()}

    def expected(text, site):
        if text is None or not site:
            return text
        rest = "\n".join(line for line in text.split("\n") if line.strip(" ") not in common[site])
        return rest if 2 * len(SPACE.findall(rest)) >= len(SPACE.findall(text)) else text

    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(df, ratio=ratio).collect()}
    assert got == {i: expected(text, site) for i, text, site in rows}
    assert any(got[i] != text for i, text, _ in rows)


def test_base_scores_follow_from_exact_counts(spark, monkeypatch):
    # Most words are rare here, so both ways of counting take part.
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 8)
    draw = random.Random(12)
    texts = [" ".join(draw.choice("The the of OF Ärger x1 , rain ñ go".split()) + "s" * int(draw.expovariate(1))
                      for _ in range(draw.randrange(40))) for _ in range(60)] + ["", None, " \n", "never seen"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [SPACE.findall((t or "").translate(lower)) + [None] for t in texts]
    counts = Counter(token for own in tokens[:40] for token in own)
    total = sum(counts.values())
    mass = total + 0.1 * (len(counts) + 1)
    model, word_counts = language_model.fit(df.where("doc_id < 40").select(F.col("text").cast("binary")))
    got = {r.doc_id: r for r in language_model.score(df, model, word_counts).collect()}
    assert model.tokens == total and len(got) == len(texts)
    for i, own in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(token in counts for token in own))
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[token] + 0.1) / mass) for token in own))


def test_leaks_have_the_best_similarity_of_all_windows(spark):
    draw = random.Random(13)
    vocabulary = [f"w{i}" for i in range(400)]
    items = {i: [draw.choice(vocabulary) for _ in range(30 + 5 * i)] for i in range(6)}
    docs = {}
    for i in range(40):
        passage = list(items[i % 6])
        for at in draw.sample(range(3), i % 4):
            passage[at] = "changed"
        around = [draw.choice(vocabulary) for _ in range(60)]
        cut = draw.randrange(60)
        docs[i] = around[:cut] + (passage if i % 5 else passage[: len(passage) // 2]) + around[cut:]

    def shingles(words):
        return Counter(zip(*(words[k:] for k in range(5))))

    expected = {}
    for d, words in docs.items():
        for i, item in items.items():
            own = shingles(item)
            windows = (shingles(words[at:at + len(item)]) for at in range(len(words) - len(item) + 1))
            best = max(sum((own & w).values()) / sum((own | w).values()) for w in windows)
            if best >= 0.8:
                expected[d, i] = pytest.approx(best)
    as_rows = lambda texts: [(k, " ".join(words)) for k, words in texts.items()]
    got = decontamination.find_leaks(spark.createDataFrame(as_rows(docs), "doc_id long, text string"),
                                     spark.createDataFrame(as_rows(items), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.similarity for r in got.collect()} == expected
    assert len(expected) > 20
