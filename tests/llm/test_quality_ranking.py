"""The quality ranking: preferences it must learn, and its accuracy on documents it never saw."""

from __future__ import annotations

import os

from crease.llm import quality_ranking
from crease.llm.jobs import quality_scores


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [(r.predicted, labels[r.doc_id]) for r in quality_scores(spark, folder).collect()
              if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 40
    assert sum(p == q for p, q in judged) >= 0.95 * len(judged)


def test_odd_rows_are_scored(spark):
    # Texts and labels are made up for the test.
    good, bad = "This is a plain sentence, and it ends here.", "### $$$ %%% BUY NOW ### $$$"
    rows = [(1, good, 1, "x"), (2, bad, 0, "x"), (3, None, None, "x"), (4, "", 7, None), (2, bad, 0, "x"), (None, " \n", 1, "x")]
    docs = quality_ranking.measure(spark.createDataFrame(rows, "doc_id long, text string, quality int, SCORE string"))
    ranking = quality_ranking.fit(docs)
    scores = {}
    for r in quality_ranking.score(docs, ranking).collect():
        assert 0 <= r.score <= 1 and scores.setdefault(r.doc_id, r.score) == r.score
    assert scores[1] >= quality_ranking.CUT > scores[2]
    unlabelled = docs.where("quality = 1")
    assert {r.score for r in quality_ranking.score(docs, quality_ranking.fit(unlabelled)).collect()} == {0.5}
    assert quality_ranking.score(docs.limit(0), ranking).count() == 0


def test_words_are_measured_to_the_end_of_the_text(spark):
    # Made-up texts that differ only after their first thousand words.
    start = " ".join(f"w{i:04}" for i in range(1000))
    texts = [start + " " + " ".join(f"v{i % kinds:04}" for i in range(1000)) for kinds in (1000, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    varied, monotonous = (r.measured for r in quality_ranking.measure(docs).orderBy("doc_id").collect())
    assert [a for a, b in zip(varied, monotonous) if a != b] == [1.0]
    assert [b for a, b in zip(varied, monotonous) if a != b] == [1001 / 2000]
