"""Warehouse sinks: idempotent Parquet refresh, lossless CSV, keyed JDBC load."""

from __future__ import annotations

import datetime
import os
import tempfile
import uuid

import pytest
from crease.plans.analytics import kpis, top_run_scorers
from crease.plans.star import Warehouse, build_star, load_feeds
from crease.schemas import (DIM_MATCH, DIM_PLAYER, DIM_TEAM, DIM_VENUE, FACT_DELIVERIES
                            )
from tests.helpers import normalised


@pytest.fixture(scope="module")
def built(spark, data_root):
    return build_star(load_feeds(spark, os.path.join(data_root, "sf0.001")))


def awkward(spark):
    """Made-up tables whose text holds every character CSV could mangle."""
    names = [(1, " lead"), (2, "trail\t"), (3, 'quo"te, comma'), (4, "Ærø Ñandú"),
             (5, ""), (6, "multi\nline"), (7, "NULL")]
    return Warehouse(
        dim_team=spark.createDataFrame(names, DIM_TEAM),
        dim_venue=spark.createDataFrame([(1, "Oval, Town ", None), (2, "Park", "")], DIM_VENUE),
        dim_player=spark.createDataFrame(names, DIM_PLAYER),
        dim_match=spark.createDataFrame(
            [(1, 2016, datetime.date(2016, 4, 1), None, 1, 2, None, 1, 1, "Runs", 5, None),
             (2, None, None, " x ", None, None, None, None, None, None, None, None)], DIM_MATCH),
        fact_deliveries=spark.createDataFrame(
            [(1, 1, 1, 0, 1, 1, 2, 1, 2, 4, 0, 4, True, None),
             (2, 1, None, None, None, None, None, None, None, None, None, None, False, "run out")],
            FACT_DELIVERIES))


def test_missing_input_fails_at_once(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        load_feeds(spark, str(tmp_path / "nowhere"))


def test_csv_feeds_read_like_parquet_feeds(spark, data_root, tmp_path):
    from crease.schemas import BALL_FEED, MATCH_FEED
    from crease.sources.feeds import read_ball_feed, read_match_feed
    folder = os.path.join(data_root, "odd")
    for name, schema, reader in (("match_feed", MATCH_FEED, read_match_feed),
                                 ("ball_feed", BALL_FEED, read_ball_feed)):
        raw = spark.read.parquet(f"{folder}/{name}.parquet")
        # Scorer files write text as it is: missing values as tokens, NULL as an empty field.
        path = str(tmp_path / name)
        (raw.write.option("header", True).option("escape", '"').option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
        from_csv = reader(spark, path, fmt="csv")
        from_parquet = reader(spark, f"{folder}/{name}.parquet")
        assert from_csv.schema == schema or [f.dataType for f in from_csv.schema] == [
            f.dataType for f in schema]
        assert normalised(from_csv.collect()) == normalised(from_parquet.collect())


def test_a_feed_without_a_declared_column_fails(spark, data_root, tmp_path):
    from crease.schemas import MATCH_FEED
    from crease.sources.feeds import FeedSchemaError, read_table
    path = str(tmp_path / "match_feed")
    spark.read.parquet(os.path.join(data_root, "sf0.001", "match_feed.parquet")).drop("venue") \
        .write.parquet(path)
    with pytest.raises(FeedSchemaError, match="venue"):
        read_table(spark, path, MATCH_FEED)
