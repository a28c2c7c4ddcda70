"""Sketch-based estimates stay within their stated error of the exact values,
and the winner model produces one probability per scored match."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crease.plans import analytics as A
from crease.plans.model import labelled_matches, winner_model
from crease.plans.star import Warehouse, build_star, load_feeds


@pytest.fixture(scope="module")
def warehouse(spark, data_root) -> Warehouse:
    return build_star(load_feeds(spark, os.path.join(data_root, "sf0.01")))


def test_distinct_batters_within_tolerance(warehouse):
    exact = {r["season"]: r["n"] for r in warehouse.fact_deliveries
             .where(F.col("batsman_id").isNotNull())
             .join(warehouse.dim_match.where(F.col("season").isNotNull()), "match_id")
             .groupBy("season").agg(F.count_distinct("batsman_id").alias("n")).collect()}
    got = {r["season"]: r["batters"] for r in A.approx_distinct_batters_by_season(warehouse).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[season] - n) <= allowed


def test_match_total_quantiles_are_near_rank_members(warehouse):
    totals = (A.match_run_totals(warehouse).select("match_id", F.col("runs").alias("total"))
              .join(warehouse.dim_match.where(F.col("venue_id").isNotNull())
                    .select("match_id", "venue_id"), "match_id")
              .join(warehouse.dim_venue, "venue_id"))
    per_venue: dict[str, list[int]] = {}
    for r in totals.collect():
        per_venue.setdefault(r["venue_name"], []).append(r["total"])
    got = A.approx_match_total_quantiles(warehouse).collect()
    assert {r["venue_name"] for r in got} == {v for v, t in per_venue.items() if len(t) >= 5}
    for r in got:
        values = sorted(t for t in per_venue[r["venue_name"]] if t is not None)
        assert r["matches"] == len(per_venue[r["venue_name"]])
        slack = max(1, 0.01 * r["matches"])
        for q, estimate in ((0.5, r["p50_runs"]), (0.9, r["p90_runs"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def test_winner_model_scores_every_match_of_the_scored_seasons(warehouse):
    scored = winner_model(warehouse).collect()
    expected = labelled_matches(warehouse).where(F.col("season").between(2022, 2024)).count()
    assert len(scored) == expected == len({r["match_id"] for r in scored})
    assert all(0.0 <= r["p_team1"] <= 1.0 for r in scored)


def test_winner_model_scores_in_a_session_that_observed_rows(spark, warehouse):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("rows")).collect()
    assert observed.get == {"rows": 3}
    assert winner_model(warehouse).collect()
