"""Diagnostics that explain what the star build dropped, rewrote or could not resolve.

They run over the same cleaned feeds as the build and are meant to be read
next to a failed quality check: which ball lines never reached the fact
table and why, which re-sent match lines were ignored, which names kept a
NULL key, and what the raw feeds look like column by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.scalars import is_decimal_text, is_token, parse_date
from crease.plans.star import Star
from crease.schemas import MATCH_CONTENT_COLUMNS


# ------------------------------------------------------------- quarantines

def rejected_balls(star: Star) -> DataFrame:
    """Every ball line that is not the source of a fact row, with the reason.

    ``missing_field``: no match id, batter or bowler.  ``duplicate``: the
    dedup kept another line (or another copy of a replayed line) with the
    same scorer content.  ``orphan``: the kept line names an unknown match.
    Together with the fact rows these are exactly the lines of the feed.

    Copies of a line share its ``line_no``, so they are counted per line and
    per input partition (collapsing before any shuffle), and each partial
    count is expanded back into rows.  A line replayed any number of times
    never lands in one task.

    Lines and matches grow with the feeds, so both are joined by a shuffle:
    a few narrow columns look small enough to broadcast long before they are.
    """
    feed = star.feeds.ball_feed
    missing = (feed.where(F.col("match_id").isNull() | F.col("batter").isNull()
                          | F.col("bowler").isNull())
               .select("line_no", "match_id", F.lit("missing_field").alias("reason")))
    partial = (star.complete.select("line_no", "match_id", F.spark_partition_id().alias("_part"))
               .groupBy("line_no", "_part")
               .agg(F.count(F.lit(1)).alias("_copies"), F.min("match_id").alias("match_id"))
               .withColumn("_first_part", F.min("_part").over(Window.partitionBy("line_no"))))
    kept = star.distinct.select("line_no", F.lit(True).alias("_kept"))
    known = (star.feeds.match_feed.select(F.col("id").alias("match_id")).distinct()
             .withColumn("_known", F.lit(True)))
    lines = (partial.join(kept.hint("merge"), "line_no", "left")
             .join(known.hint("merge"), "match_id", "left"))
    # The first partial count of a kept line holds its source copy.
    source = F.coalesce(F.col("_kept"), F.lit(False)) & (F.col("_part") == F.col("_first_part"))
    duplicates = F.array_repeat(F.lit("duplicate"), (F.col("_copies") - F.when(source, 1).otherwise(0)).cast("int"))
    orphan = F.array_repeat(F.lit("orphan"), F.when(source & F.col("_known").isNull(), 1).otherwise(0))
    return missing.unionByName(
        lines.select("line_no", "match_id", F.explode(F.concat(duplicates, orphan)).alias("reason")))


def rejected_matches(star: Star) -> DataFrame:
    """Later lines of repeated match ids, with the columns each would have changed.

    ``changed`` lists, in table order and joined by commas, the content
    columns whose value differs from the kept first line (NULL equals NULL).
    Each line is joined to the single kept line of its id, so an id sent
    many times is a skewed join on a one-row key, which adaptive execution
    splits, rather than one large window.
    """
    feed = star.feeds.match_feed
    kept = star.first_matches.select(
        "id", F.struct(*[F.col(c) for c in ["line_no", *MATCH_CONTENT_COLUMNS]]).alias("_kept"))
    later = (feed.join(kept, "id")
             .where(F.col("line_no") != F.col("_kept.line_no")))
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"_kept.{c}")), F.lit(c))
             for c in MATCH_CONTENT_COLUMNS]
    return later.select("line_no", "id", F.col("_kept.line_no").alias("kept_line_no"),
                        F.concat_ws(",", *names).alias("changed"))


# ------------------------------------------------------------------ fields

def match_field_warnings(star: Star, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Kept matches whose date or margin text is present but unreadable."""
    m = star.first_matches
    bad_date = (m.where(F.col("date").isNotNull()
                        & parse_date(F.col("date"), date_format).isNull())
                .select(F.col("id").alias("match_id"), F.lit("date").alias("field"),
                        F.col("date").alias("raw_value")))
    bad_margin = (m.where(F.col("result_margin").isNotNull()
                          & ~is_decimal_text(F.col("result_margin")))
                  .select(F.col("id").alias("match_id"), F.lit("result_margin").alias("field"),
                          F.col("result_margin").alias("raw_value")))
    return bad_date.unionByName(bad_margin)


def unresolved_names(star: Star) -> DataFrame:
    """Names present in the feeds whose dimension key came out NULL, per role.

    Match roles use the canonical names of the first match lines; ball roles
    use the rows that became fact rows (stored player names, canonical team
    names).  ``occurrences`` counts the rows.
    """
    def unresolved(rows: DataFrame, keys: dict[str, str]) -> DataFrame:
        # All roles in one pass; counted before the join, so a name on very many rows is one row there.
        names = F.explode(F.array(*(F.struct(F.lit(role).alias("role"), F.col(role).alias("raw_name"),
                                             F.col(key).alias("key")) for role, key in keys.items())))
        return (rows.select(names.alias("n")).select("n.*").where(F.col("raw_name").isNotNull() & F.col("key").isNull())
                .groupBy("role", "raw_name").agg(F.count(F.lit(1)).alias("n")))

    m = star.dim_match.select("match_id", "team1_id", "team2_id", "toss_winner_id", "winner_id")
    src = star.first_matches.select(F.col("id").alias("match_id"), "team1", "team2",
                                    "toss_winner", "winner")
    found = unresolved(src.join(m, "match_id"),
                       {role: f"{role}_id" for role in ("team1", "team2", "toss_winner", "winner")}).unionByName(
        unresolved(star.fact_rows, {"batter": "batsman_id", "bowler": "bowler_id",
                                    "batting_team": "batting_team_id", "bowling_team": "bowling_team_id"}))
    canon = star.canonical_teams.select(F.col("raw_name").alias("_team"), "canonical_name")
    is_team = ~F.col("role").isin("batter", "bowler")
    return (found.join(canon, is_team & (F.col("raw_name") == F.col("_team")), "left")
            .groupBy("role", F.coalesce("canonical_name", "raw_name").alias("name"))
            .agg(F.sum("n").cast("long").alias("occurrences")))


def run_sum_mismatches(star: Star) -> DataFrame:
    """Fact balls whose total differs from runs off the bat plus extras."""
    f = star.fact_deliveries
    return (f.where(F.col("runs_scored").isNotNull() & F.col("extra_runs").isNotNull()
                    & F.col("total_runs").isNotNull()
                    & (F.col("total_runs") != F.col("runs_scored") + F.col("extra_runs")))
            .select("id", "match_id", "runs_scored", "extra_runs", "total_runs"))


def venue_city_conflicts(star: Star) -> DataFrame:
    """Venues whose first match lines name more than one city, or a city the
    venue dimension does not keep."""
    m = star.first_matches.where(F.col("venue").isNotNull())
    per = m.groupBy(F.col("venue").alias("venue_name")).agg(
        F.count_distinct("city").cast("long").alias("cities"),
        F.count(F.lit(1)).cast("long").alias("matches"))
    kept = star.dim_venue.select("venue_name", F.col("city").alias("kept_city"))
    return (per.join(kept, "venue_name", "left")
            .where((F.col("cities") >= 2) | ((F.col("cities") >= 1) & F.col("kept_city").isNull()))
            .select("venue_name", "kept_city", "cities", "matches"))


def late_ball_report(star: Star, days: int = 2) -> DataFrame:
    """Per match, the kept balls that arrived ``days`` or more days after the match day.

    Late means at or after midnight UTC at the start of the day ``days``
    after the match date; the comparison is in microseconds since the epoch,
    so the session time zone plays no part.
    """
    m = star.dim_match.where(F.col("date").isNotNull()).select("match_id", "date")
    threshold = (F.unix_date(F.col("date")).cast("long") + F.lit(days)) * F.lit(86_400_000_000)
    balls = star.distinct.select("match_id", "ingested_at")
    return (balls.join(m, "match_id")
            .where(F.unix_micros(F.col("ingested_at")) >= threshold)
            .groupBy("match_id")
            .agg(F.count(F.lit(1)).cast("long").alias("late_balls"),
                 F.max("ingested_at").alias("last_arrival")))


# ----------------------------------------------------------------- profile

def _stored_profile(df: DataFrame, table: str) -> DataFrame:
    """rows / nulls / tokens per column in one aggregate, distinct values by unpivot."""
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_token(F.col(f.name))).alias(f"t_{f.name}"))
    counts = df.agg(*aggs)
    stack = counts.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"n_{f.name}").alias("nulls"),
                 (F.col(f"t_{f.name}") if isinstance(f.dataType, T.StringType)
                  else F.lit(0).cast("long")).alias("tokens"))
        for f in fields])).alias("s")).select("s.*")
    # Distinct stored values: one (column, value) pair per row and column,
    # thinned by a partial aggregate before the shuffle.
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"))
        for f in fields])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    distinct = (pairs.groupBy("column_name", "v").agg(F.lit(1).alias("_one"))
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (stack.join(distinct, "column_name", "left")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("rows").cast("long").alias("rows"),
                    F.col("nulls").cast("long").alias("nulls"),
                    F.col("tokens").cast("long").alias("tokens"),
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long")
                    .alias("distinct_values")))


def feed_profile(raw_match_feed: DataFrame, raw_ball_feed: DataFrame) -> DataFrame:
    """Per column of both raw feeds, as stored: rows, NULLs, tokens, distinct values."""
    return _stored_profile(raw_match_feed, "match_feed").unionByName(
        _stored_profile(raw_ball_feed, "ball_feed"))
