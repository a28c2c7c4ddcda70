"""Load newly arrived feed lines into a warehouse without rebuilding it.

Warehouse keys are ranks of sorted names, so one new name shifts the keys of
others, and a match line that arrives late turns balls already seen into
deliveries.  What is stored therefore never depends on later lines: cleaned
lines with the names as they are.  A load appends only what is new; the keys are
looked up when the tables are read, from the ranks of all names known by then.
:func:`read_history` gives exactly the tables that a full rebuild would.

Each load writes three tables in a folder of its own, published at the end:

* ``balls``: complete ball lines whose content no earlier line had;
* ``matches``: match lines whose id no earlier line had;
* ``names``: the distinct names in these lines, so that keys need no scan of the balls.

A load that stops leaves nothing visible; the next one takes the same lines
again.  Run one load of a location at a time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crease.operators.lookup import sized
from crease.plans.star import Feeds, Star, complete_balls, distinct_balls, first_match_rows, raw_names
from crease.schemas import BALL_FEED, MATCH_FEED
from crease.session import ensure_checkpoint_dir
from crease.sources.versions import new_version, publish, published

_NAMES = "role string, raw_name string"
_MARKS = "last_ball long, last_match long"


def _stored(spark: SparkSession, loads: list[str], table: str, schema) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.parquet(*(f"{load}/{table}" for load in loads)) if loads else spark.createDataFrame([], schema)


def _unseen_balls(new: DataFrame, seen: DataFrame, last_ball: int) -> DataFrame:
    """The first copies in ``new``, lines after ``last_ball``, of contents that are not in ``seen``, lines up to it.

    Old and new lines are compared together, in one shuffle: where the earliest
    copy is an old line, nothing is new.  Copies share their match, so of the
    stored lines only those of matches in ``new`` take part.  Files without such
    a match are skipped by their statistics, as a load covers few matches.
    """
    touched = new.select("match_id").distinct().checkpoint()
    lowest, highest, matches = touched.agg(F.min("match_id"), F.max("match_id"), F.count("match_id")).first()
    seen = seen.where(F.col("match_id").between(lowest, highest)).join(sized(touched, matches), "match_id", "left_semi")
    return distinct_balls(new.unionByName(seen.select(*new.columns))).where(F.col("line_no") > last_ball)


def load_new_lines(feeds: Feeds, location: str) -> dict[str, int]:
    """Append the lines of ``feeds`` past those loaded before; how many balls and matches were kept.

    Lines arrive in ascending ``line_no``.  Repeated lines are dropped however
    late they come, within one load or across loads.
    """
    spark = feeds.ball_feed.sparkSession
    ensure_checkpoint_dir(spark)
    loads = published(spark, location)
    last_ball, last_match = _stored(spark, loads, "marks", _MARKS).agg(
        F.coalesce(F.max("last_ball"), F.lit(-1)), F.coalesce(F.max("last_match"), F.lit(-1))).first()
    balls = complete_balls(feeds.ball_feed.where(F.col("line_no") > last_ball))
    matches = first_match_rows(feeds.match_feed.where(F.col("line_no") > last_match))
    balls = _unseen_balls(balls, _stored(spark, loads, "balls", BALL_FEED), last_ball) if loads else distinct_balls(balls)
    if loads:
        matches = matches.join(_stored(spark, loads, "matches", MATCH_FEED).select("id"), "id", "left_anti")

    load, kept, marks = new_version(spark, location), {}, {}
    for table, df, schema in (("balls", balls, BALL_FEED), ("matches", matches, MATCH_FEED)):
        written = Observation()
        (df.select(*schema.names).observe(written, F.count(F.lit(1)).alias("rows"), F.max("line_no").alias("last"))
         .write.parquet(f"{load}/{table}"))
        kept[table], marks[table] = written.get["rows"], written.get["last"]
    raw_names(_stored(spark, [load], "matches", MATCH_FEED), _stored(spark, [load], "balls", BALL_FEED)) \
        .write.parquet(f"{load}/names")
    # Lines after the last kept one were dropped; dropping them again next time changes nothing.
    spark.createDataFrame([(marks["balls"], marks["matches"])], _MARKS).write.parquet(f"{load}/marks")
    publish(spark, load)
    return kept


class LoadedStar(Star):
    """The five tables over lines that the loads have cleaned already."""

    def __init__(self, cleaned: Feeds, names: DataFrame):
        super().__init__(cleaned)
        self._names = names

    @property
    def first_matches(self) -> DataFrame:
        return self.feeds.match_feed

    @property
    def complete(self) -> DataFrame:
        return self.feeds.ball_feed

    @property
    def distinct(self) -> DataFrame:
        return self.feeds.ball_feed

    @cached_property
    def raw_names(self) -> DataFrame:
        ensure_checkpoint_dir(self._names.sparkSession)
        return self._names.distinct().checkpoint()


def read_history(spark: SparkSession, location: str, team_renames: DataFrame) -> LoadedStar:
    """The warehouse over everything loaded so far, with the current team names.

    Deliveries are shuffled only if a query reads their ``id``.
    """
    loads = published(spark, location)
    return LoadedStar(Feeds(_stored(spark, loads, "matches", MATCH_FEED), _stored(spark, loads, "balls", BALL_FEED),
                            team_renames), _stored(spark, loads, "names", _NAMES))
