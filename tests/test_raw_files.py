"""Warehouses built from a scorer's own CSV files, without line numbers, equal those built from numbered feeds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crease.plans.star import build_star, load_feeds, load_raw_feeds
from crease.schemas import MATCH_FEED, TABLE_ORDER
from crease.sources.feeds import FeedSchemaError, read_raw_file
from tests.helpers import normalised


def write_csv(feed, path, columns):
    """The feed's lines in order, as text, with the columns as given."""
    (feed.orderBy("line_no").select(*columns).write.options(
        header=True, escape='"', nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def test_all_tables_equal_those_of_the_numbered_feeds(spark, data_root, tmp_path):
    feeds = load_feeds(spark, os.path.join(data_root, "odd"))
    # Fields with line breaks, quotes and commas are made up for the test, on both sides.
    awkward = F.concat(F.col("venue"), F.lit('\n"North", end'))
    matches = feeds.match_feed.withColumn("venue", F.when(F.col("id") % 3 == 0, awkward).otherwise(F.col("venue")))
    feeds = type(feeds)(matches, feeds.ball_feed, feeds.team_renames)
    for name in ("match_feed", "ball_feed"):
        feed = getattr(feeds, name)
        columns = [c for c in reversed(feed.columns) if c not in ("line_no", "ingested_at")]
        decimal = "target_runs" if name == "match_feed" else "match_id"
        write_csv(feed.withColumn(decimal, F.concat(F.col(decimal).cast("string"), F.lit(".0"))),
                  str(tmp_path / name), columns)
    raw = load_raw_feeds(spark, str(tmp_path / "match_feed"), str(tmp_path / "ball_feed"), feeds.team_renames)
    expected, got = build_star(feeds), build_star(raw)
    for table in TABLE_ORDER:
        assert normalised(getattr(got, table).collect()) == normalised(getattr(expected, table).collect()), table


def test_lines_are_numbered_without_gaps_across_splits(spark, tmp_path):
    schema = type(MATCH_FEED)([f for f in MATCH_FEED.fields if f.name in ("line_no", "id", "city", "ingested_at")])
    for part in ("a", "b"):
        with open(tmp_path / f"{part}.csv", "w", encoding="utf-8") as out:
            out.write("city,id\n" + "".join(f"{part}{'x' * (i % 40)},{i}\n" for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_raw_file(spark, str(tmp_path), schema, line_breaks_in_fields=False).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line_no for r in rows] == list(range(1, 6001))
    assert [(r.city[0], r.id) for r in rows] == [(part, i) for part in "ab" for i in range(3000)]


def test_a_file_is_split_over_tasks_unless_a_field_holds_a_line_break(spark, tmp_path):
    schema = type(MATCH_FEED)([f for f in MATCH_FEED.fields if f.name in ("line_no", "id", "city", "ingested_at")])
    lines = "city,id\n" + "".join(f'"Port ""{i}"", east",{i}\n' for i in range(3000))
    (tmp_path / "plain.csv").write_text(lines)
    (tmp_path / "broken.csv").write_text(lines + '"Port\nWest",3000\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        plain, broken = (read_raw_file(spark, str(tmp_path / f"{name}.csv"), schema) for name in ("plain", "broken"))
        assert len(plain.inputFiles()) > 1 and len(broken.inputFiles()) == 1
        expected = [(i + 1, i, f'Port "{i}", east') for i in range(3000)]
        rows = [[tuple(r) for r in df.select("line_no", "id", "city").orderBy("line_no").collect()]
                for df in (plain, broken)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [expected, [*expected, (3001, 3000, "Port\nWest")]]


def test_bad_files_fail(spark, tmp_path):
    schema = type(MATCH_FEED)([f for f in MATCH_FEED.fields if f.name in ("line_no", "id", "city")])
    (tmp_path / "fraction.csv").write_text("id,city\n2.5,x\n")
    (tmp_path / "column.csv").write_text("id,town\n2,x\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_raw_file(spark, str(tmp_path / "fraction.csv"), schema)
    with pytest.raises(FeedSchemaError, match="city"):
        read_raw_file(spark, str(tmp_path / "column.csv"), schema)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_raw_file(spark, str(tmp_path / "none.csv"), schema)
