"""Clean the raw feeds and build the star schema.

The warehouse has four dimensions and one fact:

* ``dim_team``   – stripped canonical team names, keyed by code-point rank;
* ``dim_venue``  – exact venue strings with the city of their first match;
* ``dim_player`` – stripped batter and bowler names, keyed by rank;
* ``dim_match``  – one row per first match line, parsed and resolved;
* ``fact_deliveries`` – one row per distinct ball of a known match.

Dimensions are built from the cleaned feeds *before* orphan balls are
dropped, so names seen only in orphan balls still get keys.  Lookups compare
names exactly, without stripping, so a padded name keeps a NULL key that the
quality checks then report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.scalars import (
    flag_to_boolean,
    parse_date,
    parse_decimal,
    strip_whitespace,
)
from crease.operators.dedup import distinct_content, keep_first
from crease.operators.keys import rank_distinct, sequential_ids
from crease.operators.lookup import lookup_key
from crease.schemas import BALL_CONTENT_COLUMNS, BALL_FEED, MATCH_FEED, TABLE_ORDER, WAREHOUSE
from crease.session import ensure_checkpoint_dir
from crease.sources.feeds import read_ball_feed, read_match_feed, read_raw_file, read_team_renames


@dataclass(frozen=True)
class Feeds:
    """The three raw inputs, with missing-value tokens already NULL."""

    match_feed: DataFrame
    ball_feed: DataFrame
    team_renames: DataFrame


def load_feeds(spark: SparkSession, folder: str, fmt: str = "parquet") -> Feeds:
    """Read ``match_feed``, ``ball_feed`` and ``team_renames`` from ``folder``.

    Each is expected at ``{folder}/{name}.{fmt}``; a missing one fails the job.
    """
    base = folder.rstrip("/")
    return Feeds(
        match_feed=read_match_feed(spark, f"{base}/match_feed.{fmt}", fmt),
        ball_feed=read_ball_feed(spark, f"{base}/ball_feed.{fmt}", fmt),
        team_renames=read_team_renames(spark, f"{base}/team_renames.{fmt}", fmt),
    )


def load_raw_feeds(spark: SparkSession, match_file: str, ball_file: str, team_renames: DataFrame,
                   line_breaks_in_fields: bool | None = None) -> Feeds:
    """Read the scorer's own CSV files, in which a line's place stands for its ``line_no``.

    Without line breaks in fields, large files are read by many tasks; None finds out whether there are any.
    """
    return Feeds(match_feed=read_raw_file(spark, match_file, MATCH_FEED, line_breaks_in_fields),
                 ball_feed=read_raw_file(spark, ball_file, BALL_FEED, line_breaks_in_fields),
                 team_renames=team_renames)


# ----------------------------------------------------------------- cleaning

def first_match_rows(match_feed: DataFrame) -> DataFrame:
    """The first line (smallest ``line_no``) of every match id, unchanged."""
    return keep_first(match_feed, ["id"], "line_no")


def complete_balls(ball_feed: DataFrame) -> DataFrame:
    """Ball lines that name a match, a batter and a bowler."""
    return ball_feed.where(F.col("match_id").isNotNull() & F.col("batter").isNotNull()
                           & F.col("bowler").isNotNull())


def distinct_balls(complete: DataFrame) -> DataFrame:
    """One line per distinct scorer content: the earliest, with its own ``ingested_at``.

    Lines are spread by match.  The balls of a match arrive close together and
    repeat its names, so they compress well on their way, and what is summed
    or looked up per match afterwards needs no other shuffle.
    """
    return distinct_content(complete, BALL_CONTENT_COLUMNS, "line_no", carried=["ingested_at"], near=["match_id"])


def canonical_name(raw: DataFrame, raw_col: str, renames: DataFrame,
                   out_col: str = "canonical_name") -> DataFrame:
    """Add ``out_col``: the rename table's ``new_name`` where ``raw_col`` equals
    an ``old_name`` exactly, else the raw value.  Applied once, never chained.
    """
    # Both sides are small (distinct names against the rename table), so the
    # join strategy is left to the planner.
    side = renames.select(F.col("old_name").alias("_old"), F.col("new_name").alias("_new"))
    return (raw.join(side, F.col(raw_col) == F.col("_old"), "left")
               .withColumn(out_col, F.coalesce(F.col("_new"), F.col(raw_col)))
               .drop("_old", "_new"))


# Where a raw name comes from: a side of a match or ball line (feeds the team
# dimension), a toss or match winner (looked up only), or a batter or bowler.
SIDE, OUTCOME, PLAYER = "side", "outcome", "player"


def raw_names(first_matches: DataFrame, complete: DataFrame) -> DataFrame:
    """Distinct ``(role, raw_name)`` of every name column of both cleaned feeds.

    Each feed is scanned once and thinned by a partial distinct before the
    shuffle, so a name on a large share of all lines costs one row per task.
    """
    columns = ((complete, ((PLAYER, "batter"), (PLAYER, "bowler"), (SIDE, "batting_team"), (SIDE, "bowling_team"))),
               (first_matches, ((SIDE, "team1"), (SIDE, "team2"), (OUTCOME, "toss_winner"), (OUTCOME, "winner"))))
    balls, matches = (
        df.select(F.explode(F.array(*(F.struct(F.lit(role).alias("role"), F.col(c).alias("raw_name"))
                                      for role, c in own))).alias("n")).select("n.*").distinct()
        for df, own in columns)
    return balls.union(matches).where(F.col("raw_name").isNotNull()).distinct()


def canonical_team_names(names: DataFrame, renames: DataFrame) -> DataFrame:
    """Every distinct raw team name of the six team columns, with its canonical name."""
    raw = names.where(F.col("role") != PLAYER).select("raw_name").distinct()
    return canonical_name(raw, "raw_name", renames).select("raw_name", "canonical_name")


# --------------------------------------------------------------- dimensions

def _stripped_names(values: DataFrame, col: str, out_col: str) -> DataFrame:
    stripped = strip_whitespace(F.col(col))
    return (values.select(stripped.alias(out_col))
                  .where(F.col(out_col).isNotNull() & (F.col(out_col) != ""))
                  .distinct())


def build_dim_team(names: DataFrame, renames: DataFrame, materialize: bool = True,
                   rows_bound: int | None = None) -> tuple[DataFrame, int]:
    """Team dimension from team1/team2 of matches and batting/bowling teams of balls."""
    sides = names.where(F.col("role") == SIDE).select("raw_name").distinct()
    stripped = _stripped_names(canonical_name(sides, "raw_name", renames), "canonical_name",
                               "team_name")
    dim, rows = rank_distinct(stripped, "team_name", "team_id", materialize=materialize,
                              rows_bound=rows_bound)
    return dim.select("team_id", "team_name"), rows


def build_dim_player(names: DataFrame, materialize: bool = True,
                     rows_bound: int | None = None) -> tuple[DataFrame, int]:
    """Player dimension from the batter and bowler names of complete balls."""
    players = names.where(F.col("role") == PLAYER).select("raw_name")
    stripped = _stripped_names(players, "raw_name", "player_name")
    dim, rows = rank_distinct(stripped, "player_name", "player_id", materialize=materialize,
                              rows_bound=rows_bound)
    return dim.select("player_id", "player_name"), rows


def build_dim_venue(first_matches: DataFrame,
                    materialize: bool = True) -> tuple[DataFrame, int]:
    """Venue dimension: exact venue strings, each with the city of its first line."""
    venues = (first_matches.where(F.col("venue").isNotNull())
              .groupBy(F.col("venue").alias("venue_name"))
              .agg(F.min_by("city", "line_no").alias("city")))
    dim, rows = rank_distinct(venues, "venue_name", "venue_id", materialize=materialize)
    return dim.select("venue_id", "venue_name", "city"), rows


def team_key_map(canonical: DataFrame, dim_team: DataFrame, team_rows: int) -> DataFrame:
    """raw team name → team_id of its canonical name, compared exactly."""
    return lookup_key(canonical, "canonical_name", dim_team, "team_name", "team_id",
                      "team_id", team_rows).select("raw_name", "team_id")


def build_dim_match(first_matches: DataFrame, team_map: DataFrame, team_map_rows: int,
                    dim_venue: DataFrame, venue_rows: int,
                    date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Match dimension: parsed date and season, split margins, resolved keys.

    A bad date or margin becomes NULL and keeps the match.  A fractional
    margin on a runs or wickets result fails the job, since it cannot be a
    whole number of runs or wickets.
    """
    m = first_matches
    for role in ("team1", "team2", "toss_winner", "winner"):
        m = lookup_key(m, role, team_map, "raw_name", "team_id", f"{role}_id", team_map_rows)
    m = lookup_key(m, "venue", dim_venue, "venue_name", "venue_id", "venue_id", venue_rows)
    parsed = parse_date(F.col("date"), date_format)
    margin = parse_decimal(F.col("result_margin"))
    kind = F.lower(F.col("result"))
    fractional = margin != F.floor(margin)

    def whole_margin(result_kind: str):
        return F.when(kind == result_kind, F.when(
            fractional,
            F.raise_error(F.concat(F.lit("fractional margin on match "), F.col("id").cast("string"),
                                   F.lit(": "), F.col("result_margin")))
        ).otherwise(margin.cast("int")))

    return m.select(
        F.col("id").alias("match_id"),
        F.year(parsed).alias("season"),
        parsed.alias("date"),
        "city",
        "team1_id", "team2_id", "toss_winner_id", "winner_id", "venue_id",
        "result",
        whole_margin("runs").cast("int").alias("win_by_runs"),
        whole_margin("wickets").cast("int").alias("win_by_wickets"),
    )


def build_fact_rows(distinct: DataFrame, match_ids: DataFrame, dim_player: DataFrame,
                    player_rows: int, team_map: DataFrame, team_map_rows: int,
                    lines: DataFrame | None = None) -> DataFrame:
    """Distinct balls of known matches with their keys and load-order ``id``.

    Keeps the feed columns beside the keys, so that diagnostics can explain
    a NULL key by the name that produced it.  ``lines`` (the complete lines
    before deduplication) is where a player lookup too large to broadcast
    counts its hot names.
    """
    known = distinct.join(match_ids.select(F.col("id").alias("match_id")).distinct(),
                          "match_id", "left_semi")
    f = lookup_key(known, "batter", dim_player, "player_name", "player_id", "batsman_id",
                   player_rows, hot_source=lines)
    f = lookup_key(f, "bowler", dim_player, "player_name", "player_id", "bowler_id", player_rows,
                   hot_source=lines)
    f = lookup_key(f, "batting_team", team_map, "raw_name", "team_id", "batting_team_id",
                   team_map_rows)
    f = lookup_key(f, "bowling_team", team_map, "raw_name", "team_id", "bowling_team_id",
                   team_map_rows)
    return sequential_ids(f, "line_no", "id")


def fact_from_rows(rows: DataFrame) -> DataFrame:
    """Project keyed ball rows onto the fact table's columns."""
    return rows.select(
        "id", "match_id", "inning", "over", "ball", "batsman_id", "bowler_id",
        "batting_team_id", "bowling_team_id",
        F.col("batsman_runs").alias("runs_scored"), "extra_runs", "total_runs",
        flag_to_boolean(F.col("is_wicket")).alias("is_wicket"),
        F.col("dismissal_kind").alias("wicket_type"),
    )


# --------------------------------------------------------------------- star

class Star:
    """The five warehouse tables built from one set of feeds.

    Tables are lazy DataFrames; each is planned on first access.  Building a
    dimension runs one small job (its row count), which sizes the joins that
    use it.
    """

    fact_by_season = None

    def __init__(self, feeds: Feeds, date_format: str = "yyyy-MM-dd"):
        self.feeds = feeds
        self.date_format = date_format

    @cached_property
    def first_matches(self) -> DataFrame:
        return first_match_rows(self.feeds.match_feed)

    @cached_property
    def complete(self) -> DataFrame:
        return complete_balls(self.feeds.ball_feed)

    @cached_property
    def distinct(self) -> DataFrame:
        return distinct_balls(self.complete)

    @cached_property
    def raw_names(self) -> DataFrame:
        """Distinct raw names of both feeds, materialised once for every dimension."""
        ensure_checkpoint_dir(self.feeds.match_feed.sparkSession)
        return raw_names(self.first_matches, self.complete).checkpoint(eager=True)

    @cached_property
    def _name_counts(self) -> dict[str, int]:
        """Distinct raw names per role: upper bounds on every name table's size."""
        return {row["role"]: row["n"]
                for row in self.raw_names.groupBy("role").agg(F.count(F.lit(1)).alias("n"))
                .collect()}

    @cached_property
    def _team(self) -> tuple[DataFrame, int]:
        return build_dim_team(self.raw_names, self.feeds.team_renames, materialize=False,
                              rows_bound=self._name_counts.get(SIDE, 0))

    @cached_property
    def _player(self) -> tuple[DataFrame, int]:
        return build_dim_player(self.raw_names, materialize=False,
                                rows_bound=self._name_counts.get(PLAYER, 0))

    @cached_property
    def _venue(self) -> tuple[DataFrame, int]:
        # The match feed is a small share of the data, so the venue names are
        # re-derived from it rather than materialised.
        return build_dim_venue(self.first_matches, materialize=False)

    @cached_property
    def canonical_teams(self) -> DataFrame:
        return canonical_team_names(self.raw_names, self.feeds.team_renames)

    @cached_property
    def _team_map(self) -> tuple[DataFrame, int]:
        dim, rows = self._team
        # One row per distinct raw team name, derived from the materialised names;
        # its size is at most the number of raw side and outcome names.
        team_map = team_key_map(self.canonical_teams, dim, rows)
        counts = self._name_counts
        return team_map, counts.get(SIDE, 0) + counts.get(OUTCOME, 0)

    @property
    def dim_team(self) -> DataFrame:
        return self._team[0]

    @property
    def dim_player(self) -> DataFrame:
        return self._player[0]

    @property
    def dim_venue(self) -> DataFrame:
        return self._venue[0]

    @cached_property
    def dim_match(self) -> DataFrame:
        team_map, team_map_rows = self._team_map
        dim_venue, venue_rows = self._venue
        return build_dim_match(self.first_matches, team_map, team_map_rows, dim_venue,
                               venue_rows, self.date_format)

    @cached_property
    def fact_rows(self) -> DataFrame:
        team_map, team_map_rows = self._team_map
        dim_player, player_rows = self._player
        return build_fact_rows(self.distinct, self.feeds.match_feed, dim_player, player_rows,
                               team_map, team_map_rows, self.complete)

    @cached_property
    def fact_deliveries(self) -> DataFrame:
        return fact_from_rows(self.fact_rows)

    @property
    def team_map(self) -> DataFrame:
        return self._team_map[0]

    def tables(self) -> dict[str, DataFrame]:
        """The five tables in load order (parents first)."""
        return {name: getattr(self, name) for name in TABLE_ORDER}


@dataclass(frozen=True)
class Warehouse:
    """Five warehouse tables, either freshly built or read from storage.

    ``fact_by_season`` is the fact with the season by which it is stored, for
    queries that need one season only; None if it is not stored that way.
    """

    dim_team: DataFrame
    dim_venue: DataFrame
    dim_player: DataFrame
    dim_match: DataFrame
    fact_deliveries: DataFrame
    fact_by_season: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_ORDER}


def build_star(feeds: Feeds, date_format: str = "yyyy-MM-dd") -> Star:
    """Clean both feeds and build the five warehouse tables, each when it is first used."""
    return Star(feeds, date_format)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared schema of warehouse ``table``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in WAREHOUSE[table].fields])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
               .select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
