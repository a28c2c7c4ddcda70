"""Relations that must hold between jobs, checked on the dirty test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crease.plans import analytics as A
from crease.plans import diagnostics as D
from crease.plans.star import Star, Warehouse, load_feeds


@pytest.fixture(scope="module")
def star(spark, data_root):
    return Star(load_feeds(spark, os.path.join(data_root, "odd")))


@pytest.fixture(scope="module")
def warehouse(star):
    return star


def test_fact_rows_plus_rejected_lines_are_the_feed(star):
    rejected = D.rejected_balls(star)
    assert star.fact_deliveries.count() + rejected.count() == star.feeds.ball_feed.count()
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"missing_field", "duplicate", "orphan"}
    # Lines grow with the feed, so no join may send them to every task, however small they look.
    assert "BroadcastHashJoin" not in rejected._jdf.queryExecution().toString()


def test_season_kpis_add_up_to_all_seasons(warehouse):
    total = A.kpis(warehouse).first()
    per_season = A.kpis_every_season(warehouse).agg(
        *[F.sum(c).alias(c) for c in ("matches", "runs", "wickets", "sixes")]).first()
    undated = warehouse.dim_match.where(F.col("season").isNull()).select("match_id")
    rest = (A.match_run_totals(warehouse).join(undated, "match_id")
            .agg(F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"),
                 F.coalesce(F.sum("wickets"), F.lit(0)).alias("wickets"),
                 F.coalesce(F.sum("sixes"), F.lit(0)).alias("sixes")).first())
    assert total["matches"] == per_season["matches"] + undated.count()
    for c in ("runs", "wickets", "sixes"):
        assert total[c] == per_season[c] + rest[c]


def test_each_season_row_equals_the_single_season_job(warehouse):
    rows = {r["season"]: r for r in A.kpis_every_season(warehouse).collect()}
    for season in sorted(rows)[:3] + [1999]:
        single = A.kpis(warehouse, season).first()
        expected = rows.get(season)
        assert tuple(single) == ((expected["matches"], expected["runs"], expected["wickets"],
                                  expected["sixes"]) if expected else (0, 0, 0, 0))


def test_wicket_kinds_and_match_totals_add_up(warehouse):
    total = A.kpis(warehouse).first()
    assert A.wicket_kinds_by_season(warehouse).agg(F.sum("wickets")).first()[0] == total["wickets"]
    assert A.match_run_totals(warehouse).agg(F.sum("runs")).first()[0] == total["runs"]


def test_top_scorers_per_season_come_from_batter_season_runs(warehouse):
    top = {(r["season"], r["player_name"]): r["runs"]
           for r in A.top_run_scorers_every_season(warehouse).collect()}
    runs = A.batter_season_runs(warehouse).where(F.col("season").isNotNull()).collect()
    by_season: dict = {}
    for r in runs:
        by_season.setdefault(r["season"], []).append(r)
    expected = {}
    for season, rows in by_season.items():
        rows.sort(key=lambda r: (r["runs"] is not None, -(r["runs"] or 0), r["player_name"]))
        for r in rows[:10]:
            expected[(season, r["player_name"])] = r["runs"]
    assert top == expected


def test_canonical_names_are_a_fixed_point(star, spark):
    renames = star.feeds.team_renames
    canon = star.canonical_teams
    again = (canon.select(F.col("canonical_name").alias("raw_name"))
             .join(renames, F.col("raw_name") == F.col("old_name"), "left")
             .where(F.col("old_name").isNotNull() & F.col("raw_name").isin(
                 [r["new_name"] for r in renames.collect()])))
    assert again.count() == 0


def test_a_line_replayed_many_times_is_one_fact_row(spark):
    import datetime

    from crease.plans.star import Feeds
    from crease.schemas import BALL_FEED, MATCH_FEED, TEAM_RENAMES
    from crease.sources.feeds import null_token_strings

    at = datetime.datetime(2016, 4, 1)

    def ball(line, match, batter):
        values = dict(line_no=line, match_id=match, inning=1, over=0, ball=line, batter=batter,
                      bowler="Zane", batting_team="A", bowling_team="B", batsman_runs=1,
                      extra_runs=0, total_runs=1, is_wicket=0, ingested_at=at)
        return tuple(values.get(f.name) for f in BALL_FEED.fields)

    def match(line, mid):
        values = dict(line_no=line, id=mid, date="2016-04-01", team1="A", team2="B",
                      ingested_at=at)
        return tuple(values.get(f.name) for f in MATCH_FEED.fields)

    # Made-up feed: line 1 replayed 600 times; lines 3 and 4 name an unknown
    # match, and line 4 is replayed 40 times.
    balls = [ball(1, 7, "Asha")] * 600 + [ball(2, 7, "Bo"), ball(3, 9, "Cy")] + [ball(4, 9, "Cy")] * 40
    feeds = Feeds(
        match_feed=null_token_strings(spark.createDataFrame([match(1, 7)], MATCH_FEED)),
        ball_feed=null_token_strings(spark.createDataFrame(balls, BALL_FEED).repartition(6)),
        team_renames=spark.createDataFrame([], TEAM_RENAMES))
    star = Star(feeds)
    rejected = D.rejected_balls(star)
    reasons = {r["reason"]: r["n"] for r in rejected.groupBy("reason")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert star.fact_deliveries.count() == 2
    assert reasons == {"duplicate": 599 + 39, "orphan": 2}
    assert star.fact_deliveries.count() + rejected.count() == len(balls)


def test_unresolved_names_read_the_deliveries_once(star):
    plan = D.unresolved_names(star)._jdf.queryExecution().optimizedPlan().toString()
    # Deliveries are the balls of known matches.
    assert plan.count("Join LeftSemi") == 1
