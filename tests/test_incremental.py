"""Loads of newly arrived lines: the same tables as a full rebuild, whatever arrives when."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crease.plans import incremental
from crease.plans.star import Feeds, build_star, complete_balls, distinct_balls, load_feeds
from tests.helpers import normalised


def _tables(w):
    return {name: normalised(df.collect()) for name, df in w.tables().items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_in_parts_equal_a_full_rebuild(spark, data_root, tmp_path, folder):
    feeds, location = load_feeds(spark, os.path.join(data_root, folder)), str(tmp_path / "history")
    balls, matches = (f.agg(F.max("line_no")).first()[0] for f in (feeds.ball_feed, feeds.match_feed))
    # The first balls arrive before any match line; the last load brings nothing new.
    for ball, match in ((balls // 3, -1), (balls // 2, matches // 2), (balls, matches), (balls, matches)):
        kept = incremental.load_new_lines(
            Feeds(feeds.match_feed.where(F.col("line_no") <= match), feeds.ball_feed.where(F.col("line_no") <= ball),
                  feeds.team_renames), location)
    assert kept == {"balls": 0, "matches": 0}
    assert _tables(incremental.read_history(spark, location, feeds.team_renames)) == _tables(build_star(feeds))


def test_reading_without_ids_does_not_shuffle_the_deliveries(spark, data_root, tmp_path):
    feeds, location = load_feeds(spark, os.path.join(data_root, "sf0.001")), str(tmp_path / "history")
    incremental.load_new_lines(feeds, location)
    fact = incremental.read_history(spark, location, feeds.team_renames).fact_deliveries
    plan = fact.select("batsman_id", "total_runs")._jdf.queryExecution().optimizedPlan().toString()
    # Only the names of players are ranked; the deliveries get no buckets to be numbered in.
    assert "_bucket" not in plan


def test_new_balls_are_compared_with_old_ones_in_one_shuffle(spark, data_root):
    balls = complete_balls(load_feeds(spark, os.path.join(data_root, "sf0.001")).ball_feed)
    cut = balls.agg(F.max("line_no")).first()[0] // 2
    old, new = balls.where(F.col("line_no") <= cut), balls.where(F.col("line_no") > cut)
    # Every other old ball is sent again, as lines made up for the test.
    again = old.where(F.col("line_no") % 2 == 0).withColumn("line_no", F.col("line_no") + 10 * cut)
    found = incremental._unseen_balls(new.union(again), distinct_balls(old), cut)
    expected = distinct_balls(balls).where(F.col("line_no") > cut)
    assert normalised(found.collect()) == normalised(expected.collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan
