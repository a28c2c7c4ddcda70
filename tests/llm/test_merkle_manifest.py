"""Roots and proofs against a tree built row by row, with arrays so small that every tree needs several."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from crease.llm import merkle_manifest
from crease.llm.merkle_manifest import build_manifest, folded_root, leaf_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 7])
def test_every_row_proves_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "ARRAY", 3 ** levels)
    keys = [*range(-70, 5, 3), 2 ** 40, 2 ** 62, *range(1000, 1011)]
    rows = [(k, [None, "", "b", "é"][i % 4] if i % 7 else "b", None if i % 5 == 0 else f"t{i}") for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, SOURCE string, text string")
    leaves = docs.select("doc_id", "SOURCE", leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    got = build_manifest(leaves).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    plain = {k: digest(f"{len(str(k))}:{k}" + ("-" if t is None else f"{len(t)}:{t}")) for k, _, t in rows}
    names = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    tops = {name: top([plain[k] for k, s, _ in sorted(rows, key=lambda r: r[0]) if s == name]) for name in names}
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot) == (plain[r.doc_id], tops[r.SOURCE])
        assert r.root == r.folded == top([tops[name] for name in names])


def test_repeated_and_missing_keys(spark):
    rows = [(1, "s", "b"), (1, "s", "a"), (1, "s", "a"), (2, "s", "c"), (None, "s", "d")]
    got = build_manifest(spark.createDataFrame(rows, "doc_id long, source string, leaf string")).withColumn(
        "ok", folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert sorted(((r.leaf, r.ok) for r in got), key=str) == [("a", True), ("a", True), ("b", False), ("c", True), ("d", None)]
    assert {r.root for r in got} == {digest("ac"), None}
    assert build_manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0
