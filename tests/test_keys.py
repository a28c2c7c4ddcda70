"""Gap-free numbering: both paths of the surrogate keys and the bucketed row ids."""

from __future__ import annotations

from crease.operators.dedup import distinct_content, keep_first
from crease.operators.keys import rank_distinct, sequential_ids


def test_ranked_names_are_the_same_in_one_task_or_in_ranges(spark):
    names = ["de Wit", "Zane", "Asha", "Bo", "Åse", "asha", "Zürich", "", "Orphan"] + [
        f"Player {i}" for i in range(200)]
    df = spark.createDataFrame([(n,) for n in names], "name STRING")
    small, n_small = rank_distinct(df, "name", "key")
    ranged, n_ranged = rank_distinct(df, "name", "key", single_task_limit=0, num_ranges=7)
    expected = {name: i + 1 for i, name in enumerate(sorted(names))}
    assert n_small == n_ranged == len(names)
    assert {r["name"]: r["key"] for r in small.collect()} == expected
    assert {r["name"]: r["key"] for r in ranged.collect()} == expected


def test_sequential_ids_over_many_buckets(spark):
    lines = [(i * 3 + (i % 5),) for i in range(5000)]
    df = spark.createDataFrame(lines, "line_no LONG").repartition(9)
    got = sequential_ids(df, "line_no", "id", bucket_bits=3)
    expected = {line: i + 1 for i, (line,) in enumerate(sorted(lines))}
    assert {r["line_no"]: r["id"] for r in got.collect()} == expected


def test_sequential_ids_with_far_outlying_values(spark):
    df = spark.createDataFrame([(10,), (20,), (10**18 + 1,), (10**18,), (-5,)], "line_no LONG")
    got = sequential_ids(df, "line_no")
    assert sorted(tuple(r) for r in got.collect()) == [(-5, 1), (10, 2), (20, 3), (10**18, 4), (10**18 + 1, 5)]


def test_keep_first_takes_smallest_order_value_and_groups_nulls(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 2, "a"), (None, 9, "x"), (None, 4, "y"), (2, 1, "c")],
                               "k INT, o INT, v STRING")
    got = [tuple(r) for r in keep_first(df, ["k"], "o").collect()]
    assert sorted(got, key=lambda t: (t[0] is None, t)) == [(1, 2, "a"), (2, 1, "c"), (None, 4, "y")]


def test_distinct_content_keeps_earliest_with_its_own_carried_value(spark):
    df = spark.createDataFrame([(3, "a", None, 30), (1, "a", None, 10), (1, "a", None, 10),
                                (2, "b", "x", 20), (5, "b", "x", 50), (4, "b", None, 40)],
                               "line_no INT, c1 STRING, c2 STRING, at INT")
    got = sorted(tuple(r) for r in distinct_content(df, ["c1", "c2"], "line_no", ["at"]).collect())
    assert got == [(1, "a", None, 10), (2, "b", "x", 20), (4, "b", None, 40)]


def test_distinct_content_holds_no_rows_before_they_are_spread(spark):
    df = spark.createDataFrame([(1, 7, "a"), (2, 7, "a"), (3, 7, "b")], "line_no INT, m INT, c STRING")
    per_match = distinct_content(df, ["m", "c"], "line_no", near=["m"]).groupBy("m").count()
    assert [tuple(r) for r in per_match.collect()] == [(7, 2)]
    # The plan lists later steps first: rows move once, before anything is grouped.
    plan = per_match._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
