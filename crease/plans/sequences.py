"""Longest win streaks.

Games count in (date, match_id) order.  A team plays a fixed share of all
matches, so "all games of one team" is a hot group that must never land in a
single task.  The longest streak is a fold with an associative summary, so it is
computed per (team, match day) in parallel, and the day summaries are then
combined per team with running windows over at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.star import Warehouse


def _team_games(dim_match: DataFrame) -> DataFrame:
    """One row per (team, match) of dated matches, with ``win``.

    A match whose two sides are the same team is one game for it.
    """
    m = dim_match.where(F.col("date").isNotNull())
    sides = m.select("match_id", "date", "winner_id", F.explode(
        F.array_distinct(F.array("team1_id", "team2_id"))).alias("team_id"))
    return (sides.where(F.col("team_id").isNotNull())
            .select("match_id", "date", "team_id",
                    F.coalesce(F.col("winner_id") == F.col("team_id"), F.lit(False)).alias("win")))


def longest_win_streak(w: Warehouse) -> DataFrame:
    """Per team: games with a date, and the longest run of consecutive wins."""
    games = _team_games(w.dim_match)
    day = ["team_id", "date"]
    order = [F.col("match_id")]
    ranked = games.withColumn("rn", F.row_number().over(Window.partitionBy(*day).orderBy(*order)))
    # Per (team, day): games, first and last loss position, longest run of wins.
    losses = ranked.groupBy(*day).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(~F.col("win"), F.col("rn"))).alias("first_loss"),
        F.max(F.when(~F.col("win"), F.col("rn"))).alias("last_loss"))
    wins = ranked.where(F.col("win")).withColumn(
        "run", F.col("rn") - F.row_number().over(Window.partitionBy(*day).orderBy(*order)))
    runs = (wins.groupBy(*day, "run").agg(F.count(F.lit(1)).alias("len"))
            .groupBy(*day).agg(F.max("len").alias("inner")))
    chunks = (losses.join(runs, day, "left").select(
        *day, "n",
        F.coalesce(F.col("inner"), F.lit(0)).alias("inner"),
        F.coalesce(F.col("first_loss") - 1, F.col("n")).alias("prefix"),
        F.coalesce(F.col("n") - F.col("last_loss"), F.col("n")).alias("suffix"),
        F.col("first_loss").isNull().alias("all_won")))
    # Combine the days of a team: the run that ends a day carries into the next.
    by_day = Window.partitionBy("team_id").orderBy("date")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = chunks.withColumn("block", F.sum(F.when(~F.col("all_won"), 1).otherwise(0)).over(upto))
    carry = Window.partitionBy("team_id", "block").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    chunks = chunks.withColumn(
        "ending", F.sum(F.when(F.col("all_won"), F.col("n")).otherwise(F.col("suffix"))).over(carry))
    chunks = chunks.withColumn(
        "best", F.greatest(F.col("inner"),
                           F.coalesce(F.lag("ending").over(by_day), F.lit(0)) + F.col("prefix")))
    per_team = chunks.groupBy("team_id").agg(F.sum("n").cast("long").alias("games"),
                                             F.max("best").cast("long").alias("longest_streak"))
    return per_team.join(w.dim_team, "team_id").select("team_name", "games", "longest_streak")
