"""Players over time and against each other.

Names are compared exactly as stored; one name under several ids is one player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.lookup import sized
from crease.plans.star import Warehouse
from crease.session import ensure_checkpoint_dir

# Deliveries' worth of average results that are added to every player's own.
PRIOR_BALLS = 100
RECENT_MATCHES = 10


def batter_form(w: Warehouse, recent: int = RECENT_MATCHES) -> DataFrame:
    """Each batter's runs in every dated match, beside the record up to then.

    Deliveries are summed per batter and match before anything is joined or
    ordered, so what is sorted per player is one short row for each match.
    """
    played = (w.fact_deliveries.groupBy("batsman_id", "match_id")
              .agg(F.sum("runs_scored").alias("runs"), F.count(F.lit(1)).alias("balls"))
              .join(w.dim_player.select(F.col("player_id").alias("batsman_id"), "player_name"), "batsman_id")
              .groupBy("player_name", "match_id")
              .agg(F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"), F.sum("balls").alias("balls"))
              .join(w.dim_match.where(F.col("date").isNotNull()).select("match_id", "date"), "match_id"))
    in_order = Window.partitionBy("player_name").orderBy("date", "match_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return played.select(
        "player_name", "match_id", "runs", "balls",
        F.count(F.lit(1)).over(before).alias("matches_before"),
        F.coalesce(F.sum("runs").over(before), F.lit(0)).alias("runs_before"),
        F.avg("runs").over(in_order.rowsBetween(-recent, -1)).alias("recent_runs"))


def _pull(pairs: DataFrame, steps: DataFrame, players: int) -> DataFrame:
    """Per player, the ``step`` of everyone they met, each times the balls between the two.

    The rows of ``pairs`` lie together by ``player``, so once the steps are sent to
    them, only one sum per player is left to move.
    """
    return (pairs.join(sized(steps.select(F.col("player").alias("other"), "step"), players), "other")
            .groupBy("player").agg(F.sum(F.col("balls") * F.col("step")).alias("pull")))


def opponent_adjusted_rates(w: Warehouse, prior_balls: int = PRIOR_BALLS, precision: float = 1e-6) -> DataFrame:
    """Runs per ball of every batter and bowler, allowing for the opponents each of them faced.

    A delivery's runs are the overall mean plus an effect of the batter and one of
    the bowler.  All effects are fitted together by least squares, with a penalty
    of ``prior_balls`` times their squares that keeps players with few balls near
    the mean.  The equations are solved by conjugate gradients: each step is one
    join and one sum over the pairs that met, and only two numbers come to the
    driver.  The penalty bounds the error by the residual, so the steps end once
    no rate is off by more than ``precision`` times the mean.
    """
    ensure_checkpoint_dir(w.dim_player.sparkSession)
    # A number stands for each name, which makes the rows that every step reads short.
    numbers = (w.dim_player.select("player_name").distinct()
               .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    numbered = (w.dim_player.alias("p").join(numbers.alias("n"), F.expr("p.player_name <=> n.player_name"))
                .select("player_id", "number").checkpoint())

    def ids(role: str) -> DataFrame:
        return numbered.select(F.col("player_id").alias(f"{role}_id"), F.col("number").alias(role))

    met = (w.fact_deliveries.where(F.col("runs_scored").isNotNull()).groupBy("batsman_id", "bowler_id")
           .agg(F.count(F.lit(1)).alias("balls"), F.sum("runs_scored").alias("runs"))
           .join(ids("batsman"), "batsman_id").join(ids("bowler"), "bowler_id"))
    # Who both bats and bowls is two players: even numbers bat, odd ones bowl.
    bat, bowl = F.col("batsman") * 2, F.col("bowler") * 2 + 1
    # Each pair once from either side.
    pairs = (met.select(F.explode(F.array(F.struct(bat.alias("player"), bowl.alias("other")),
                                          F.struct(bowl.alias("player"), bat.alias("other")))).alias("p"),
                        "balls", "runs").select("p.*", "balls", "runs")
             .repartition("player").groupBy("player", "other")
             .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")).checkpoint())
    mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0]
    if mean is None:
        mean = 0.0

    # Effects start at 0.  ``rest`` is what they leave unexplained, ``step`` the direction to change them in.
    rest = F.sum("runs") - mean * F.sum("balls")
    state = (pairs.groupBy("player").agg(F.sum("balls").alias("balls"), rest.alias("rest"))
             .select("player", "balls", F.lit(0.0).alias("effect"), "rest",
                     (F.col("rest") / (F.col("balls") + prior_balls)).alias("step")).checkpoint())
    players = state.count()
    scaled = F.col("rest") / (F.col("balls") + prior_balls)

    def sizes(df: DataFrame) -> tuple[float, float]:
        """The residual's scaled square and its length."""
        squares = df.agg(F.sum(F.col("rest") * scaled), F.sqrt(F.sum(F.col("rest") * F.col("rest")))).first()
        return squares[0] or 0.0, squares[1] or 0.0

    size, length = sizes(state)
    while length > precision * abs(mean) * prior_balls:
        moved = state.join(_pull(pairs, state, players), "player").withColumn(
            "change", (F.col("balls") + prior_balls) * F.col("step") + F.col("pull")).drop("pull").checkpoint()
        far = size / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = moved.select("player", "balls", (F.col("effect") + far * F.col("step")).alias("effect"),
                             (F.col("rest") - far * F.col("change")).alias("rest"), "step")
        before, (size, length) = size, sizes(moved)
        state = moved.withColumn("step", scaled + size / before * F.col("step"))
    return (state.withColumn("number", F.shiftright("player", 1)).join(numbers, "number")
            .select("player_name", F.when(F.col("player") % 2 == 0, "bat").otherwise("bowl").alias("role"), "balls",
                    (F.col("effect") + mean).alias("rate")))
