"""Season-filterable analytical queries over the warehouse tables.

Every query takes a :class:`~crease.plans.star.Warehouse` (built or read from
storage) and returns a DataFrame.  ``season`` is ``"All"`` for every match,
NULL seasons included, or a calendar year.

The fact table carries no season, so a season filter needs the match
dimension.  Both grow with the data, so the fact is first aggregated per
match (or per match and player) with a map-side partial step, and only those
much smaller rows are joined to ``dim_match``; the fact itself never shuffles
on a name, and a hot batter costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalars import round_ratio_half_up
from crease.plans.star import Warehouse

ALL = "All"


# ------------------------------------------------------------------ helpers

def counted_matches(dim_match: DataFrame, season=ALL) -> DataFrame:
    """The match rows a season selects: all of them for ``"All"``, else one year."""
    if season == ALL:
        return dim_match
    return dim_match.where(F.col("season") == F.lit(int(season)))


def balls_of(w: Warehouse, season=ALL) -> DataFrame:
    """The fact rows a season selects, before anything is aggregated."""
    if season == ALL:
        return w.fact_deliveries
    if w.fact_by_season is not None:  # only this season's files are read
        return w.fact_by_season.where(F.col("season") == F.lit(int(season))).drop("season")
    return w.fact_deliveries.join(counted_matches(w.dim_match, season).select("match_id"), "match_id", "left_semi")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _rank_within(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows of each partition in ``order`` (no ties across the cut)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k).drop("_rk")


def seasons(w: Warehouse) -> DataFrame:
    """Distinct non-NULL seasons of ``dim_match``, ascending."""
    return (w.dim_match.where(F.col("season").isNotNull()).select("season").distinct()
            .orderBy("season"))


# --------------------------------------------------------- per-match rollups

def match_run_totals(w: Warehouse, season=ALL) -> DataFrame:
    """Per match with fact rows: deliveries, runs, extras, wickets, fours, sixes."""
    return (balls_of(w, season).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("total_runs").cast("long").alias("runs"),
        F.sum("extra_runs").cast("long").alias("extras"),
        _count_if(F.col("is_wicket")).alias("wickets"),
        _count_if(F.col("runs_scored") == 4).alias("fours"),
        _count_if(F.col("runs_scored") == 6).alias("sixes"),
    ))


def innings_scorecard(w: Warehouse) -> DataFrame:
    """Per (match, innings): deliveries, runs, extras, wickets and the last over."""
    return (w.fact_deliveries.groupBy("match_id", "inning").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("total_runs").cast("long").alias("runs"),
        F.sum("extra_runs").cast("long").alias("extras"),
        _count_if(F.col("is_wicket")).alias("wickets"),
        F.max("over").cast("int").alias("last_over"),
    ))


# -------------------------------------------------------------------- KPIs

def _kpi_columns(totals: DataFrame, group: list[str]) -> DataFrame:
    grouped = totals.groupBy(*group) if group else totals
    return grouped.agg(
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
        F.coalesce(F.sum("wickets"), F.lit(0)).cast("long").alias("wickets"),
        F.coalesce(F.sum("sixes"), F.lit(0)).cast("long").alias("sixes"),
    )


def kpis(w: Warehouse, season=ALL) -> DataFrame:
    """One row of headline totals: matches, runs, wickets, sixes; zeros when empty.

    ``matches`` counts the selected match rows, those without balls included;
    the other totals come from the fact rows of those matches.
    """
    m = counted_matches(w.dim_match, season)
    totals = match_run_totals(w, season).join(m.select("match_id"), "match_id")
    matches = m.agg(F.count(F.lit(1)).cast("long").alias("matches"))
    return matches.crossJoin(_kpi_columns(totals, [])).select("matches", "runs", "wickets",
                                                              "sixes")


def kpis_every_season(w: Warehouse) -> DataFrame:
    """``kpis`` for every non-NULL season in one job, with a ``season`` column."""
    m = w.dim_match.where(F.col("season").isNotNull()).select("match_id", "season")
    matches = m.groupBy("season").agg(F.count(F.lit(1)).cast("long").alias("matches"))
    totals = _kpi_columns(match_run_totals(w).join(m, "match_id"), ["season"])
    return (matches.join(totals, "season", "left")
            .select("season", "matches",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("runs", "wickets", "sixes")]))


# ------------------------------------------------------------- run scorers

def _batter_match_runs(w: Warehouse, season=ALL) -> DataFrame:
    return (balls_of(w, season).where(F.col("batsman_id").isNotNull())
            .groupBy("match_id", "batsman_id")
            .agg(F.sum("runs_scored").cast("long").alias("runs"),
                 F.count(F.lit(1)).alias("balls"),
                 _count_if(F.col("runs_scored") == 4).alias("fours"),
                 _count_if(F.col("runs_scored") == 6).alias("sixes")))


def _runs_order() -> list[Column]:
    return [F.desc_nulls_first("runs"), F.asc("player_name")]


def top_run_scorers(w: Warehouse, season=ALL, limit: int = 10) -> DataFrame:
    """The ``limit`` batters with the most runs off the bat (extras excluded).

    Ordered by runs descending with NULL first, then name; ties at the cut go
    to the earlier name.
    """
    m = counted_matches(w.dim_match, season).select("match_id")
    per_player = (_batter_match_runs(w, season).join(m, "match_id").groupBy("batsman_id")
                  .agg(F.sum("runs").alias("runs")))
    named = (per_player.join(w.dim_player, F.col("batsman_id") == F.col("player_id"))
             .groupBy("player_name").agg(F.sum("runs").cast("long").alias("runs")))
    return named.orderBy(*_runs_order()).limit(limit)


def batter_season_runs(w: Warehouse) -> DataFrame:
    """Runs, balls faced, fours and sixes per (season, batter); NULL season is a group."""
    m = w.dim_match.select("match_id", "season")
    per = (_batter_match_runs(w).join(m, "match_id").groupBy("season", "batsman_id")
           .agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"),
                F.sum("fours").alias("fours"), F.sum("sixes").alias("sixes")))
    return (per.join(w.dim_player, F.col("batsman_id") == F.col("player_id"))
            .groupBy("season", "player_name")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("runs", "balls", "fours", "sixes")]))


def top_run_scorers_every_season(w: Warehouse, limit: int = 10) -> DataFrame:
    """The ``limit`` leading scorers of every non-NULL season in one job."""
    per = batter_season_runs(w).where(F.col("season").isNotNull())
    return _rank_within(per, ["season"], _runs_order(), limit).select("season", "player_name",
                                                                     "runs")


# ---------------------------------------------------------------- bowling

def _bowler_match_figures(w: Warehouse, season=ALL) -> DataFrame:
    return (balls_of(w, season).where(F.col("bowler_id").isNotNull())
            .groupBy("match_id", "bowler_id")
            .agg(F.count(F.lit(1)).alias("balls"),
                 F.sum("total_runs").cast("long").alias("runs"),
                 _count_if(F.col("is_wicket")).alias("wickets")))


def _economy(runs: str, balls: str) -> Column:
    return round_ratio_half_up(F.lit(6) * F.col(runs), F.col(balls), 2)


def _economy_order() -> list[Column]:
    return [F.asc_nulls_last("economy"), F.asc("player_name")]


def default_min_balls(season) -> int:
    """500 balls over all seasons, 120 within one season."""
    return 500 if season == ALL else 120


def bowling_economy(w: Warehouse, season=ALL, min_balls: int | None = None,
                    limit: int = 10) -> DataFrame:
    """The ``limit`` most economical bowlers with at least ``min_balls`` balls.

    Every delivery is a ball and every run counts against the bowler; the
    economy is ``6 * runs / balls`` rounded to 2 places, halves away from
    zero, and the order uses the rounded value, NULL last, then the name.
    """
    if min_balls is None:
        min_balls = default_min_balls(season)
    m = counted_matches(w.dim_match, season).select("match_id")
    per_player = (_bowler_match_figures(w, season).join(m, "match_id").groupBy("bowler_id")
                  .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")))
    named = (per_player.join(w.dim_player, F.col("bowler_id") == F.col("player_id"))
             .groupBy("player_name")
             .agg(F.sum("balls").cast("long").alias("balls"),
                  F.sum("runs").cast("long").alias("runs")))
    return (named.where(F.col("balls") >= min_balls)
            .select("player_name", _economy("runs", "balls").alias("economy"), "balls")
            .orderBy(*_economy_order()).limit(limit))


def bowler_season_figures(w: Warehouse) -> DataFrame:
    """Balls, runs conceded, wickets and economy per (season, bowler); no threshold."""
    m = w.dim_match.select("match_id", "season")
    per = (_bowler_match_figures(w).join(m, "match_id").groupBy("season", "bowler_id")
           .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"),
                F.sum("wickets").alias("wickets")))
    named = (per.join(w.dim_player, F.col("bowler_id") == F.col("player_id"))
             .groupBy("season", "player_name")
             .agg(F.sum("balls").cast("long").alias("balls"),
                  F.sum("runs").cast("long").alias("runs_conceded"),
                  F.sum("wickets").cast("long").alias("wickets")))
    return named.select("season", "player_name", "balls", "runs_conceded", "wickets",
                        _economy("runs_conceded", "balls").alias("economy"))


def bowling_economy_every_season(w: Warehouse, min_balls: int = 120,
                                 limit: int = 10) -> DataFrame:
    """``bowling_economy`` for every non-NULL season in one job."""
    figures = (bowler_season_figures(w)
               .where(F.col("season").isNotNull() & (F.col("balls") >= min_balls)))
    return _rank_within(figures, ["season"], _economy_order(), limit).select(
        "season", "player_name", "economy", "balls")


# ------------------------------------------------------------------- teams

def _team_games(m: DataFrame, group: list[str]) -> DataFrame:
    """Games per team: one row per side of every match (both sides kept)."""
    sides = m.select(*group, F.explode(F.array("team1_id", "team2_id")).alias("team_id"))
    return (sides.where(F.col("team_id").isNotNull()).groupBy(*group, "team_id")
            .agg(F.count(F.lit(1)).alias("games")))


def _team_wins(m: DataFrame, group: list[str]) -> DataFrame:
    return (m.where(F.col("winner_id").isNotNull())
            .groupBy(*group, F.col("winner_id").alias("team_id"))
            .agg(F.count(F.lit(1)).alias("wins")))


def _team_record(w: Warehouse, m: DataFrame, group: list[str]) -> DataFrame:
    """Games and wins per team (and group); teams are those that played.

    Wins are matched to games null-safely, so a NULL season is one group.
    """
    played = _team_games(m, group).join(w.dim_team, "team_id").alias("p")
    won = _team_wins(m, group).alias("w")
    cond = F.col("p.team_id") == F.col("w.team_id")
    for g in group:
        cond = cond & F.col(f"p.{g}").eqNullSafe(F.col(f"w.{g}"))
    return (played.join(won, cond, "left")
            .select(*[F.col(f"p.{g}").alias(g) for g in group], F.col("p.team_name"),
                    F.col("p.games").cast("long").alias("games"),
                    F.coalesce(F.col("w.wins"), F.lit(0)).cast("long").alias("wins")))


def _win_pct() -> Column:
    return round_ratio_half_up(F.lit(100) * F.col("wins"), F.col("games"), 1)


def _win_order() -> list[Column]:
    return [F.desc("win_pct"), F.asc("team_name")]


def team_win_pct(w: Warehouse, season=ALL, min_games: int = 5) -> DataFrame:
    """Win percentage of every team with at least ``min_games`` games.

    A match without a winner is still a game for both sides; any winner id
    is a win whatever the result says.  No limit.
    """
    m = counted_matches(w.dim_match, season)
    return (_team_record(w, m, []).where(F.col("games") >= min_games)
            .select("team_name", _win_pct().alias("win_pct"), "games")
            .orderBy(*_win_order()))


def team_season_record(w: Warehouse) -> DataFrame:
    """Games, wins and win percentage per (season, team); NULL season is a group."""
    return _team_record(w, w.dim_match, ["season"]).select(
        "season", "team_name", "games", "wins", _win_pct().alias("win_pct"))


def team_win_pct_every_season(w: Warehouse, min_games: int = 5) -> DataFrame:
    """``team_win_pct`` for every non-NULL season in one job."""
    m = w.dim_match.where(F.col("season").isNotNull())
    return (_team_record(w, m, ["season"]).where(F.col("games") >= min_games)
            .select("season", "team_name", _win_pct().alias("win_pct"), "games"))


# ------------------------------------------------------------------ venues

def _venue_order() -> list[Column]:
    return [F.desc_nulls_first("avg_runs"), F.asc("venue_name")]


def _venue_means(w: Warehouse, m: DataFrame, group: list[str], season=ALL) -> DataFrame:
    totals = match_run_totals(w, season).select("match_id", F.col("runs").alias("total"))
    placed = (totals.join(m.where(F.col("venue_id").isNotNull())
                          .select("match_id", "venue_id", *group), "match_id")
              .join(w.dim_venue, "venue_id"))
    return placed.groupBy(*group, "venue_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("total").alias("_sum"),
        F.count("total").alias("_n"))


def venue_scoring(w: Warehouse, season=ALL, min_matches: int = 5, limit: int = 12) -> DataFrame:
    """The ``limit`` venues with the highest mean match total, with ``min_matches``.

    Only matches with balls and a venue count, towards both the mean and the
    threshold; the mean is rounded to 0 places, halves away from zero.
    """
    m = counted_matches(w.dim_match, season)
    means = _venue_means(w, m, [], season).where(F.col("matches") >= min_matches)
    return (means.select("venue_name", round_ratio_half_up("_sum", "_n", 0).alias("avg_runs"))
            .orderBy(*_venue_order()).limit(limit))


def venue_scoring_every_season(w: Warehouse, min_matches: int = 5, limit: int = 12) -> DataFrame:
    """``venue_scoring`` for every non-NULL season in one job."""
    m = w.dim_match.where(F.col("season").isNotNull())
    means = (_venue_means(w, m, ["season"]).where(F.col("matches") >= min_matches)
             .select("season", "venue_name",
                     round_ratio_half_up("_sum", "_n", 0).alias("avg_runs")))
    return _rank_within(means, ["season"], _venue_order(), limit)


# ----------------------------------------------------------- match records

def head_to_head(w: Warehouse) -> DataFrame:
    """Games and wins of each unordered pair of teams, all seasons."""
    m = w.dim_match.where(F.col("team1_id").isNotNull() & F.col("team2_id").isNotNull()
                          & (F.col("team1_id") != F.col("team2_id")))
    t1 = w.dim_team.select(F.col("team_id").alias("team1_id"), F.col("team_name").alias("n1"))
    t2 = w.dim_team.select(F.col("team_id").alias("team2_id"), F.col("team_name").alias("n2"))
    named = m.join(t1, "team1_id").join(t2, "team2_id")
    first_is_a = F.col("n1") < F.col("n2")
    pairs = named.select(
        F.when(first_is_a, F.col("n1")).otherwise(F.col("n2")).alias("team_a"),
        F.when(first_is_a, F.col("n2")).otherwise(F.col("n1")).alias("team_b"),
        F.when(first_is_a, F.col("team1_id")).otherwise(F.col("team2_id")).alias("a_id"),
        F.when(first_is_a, F.col("team2_id")).otherwise(F.col("team1_id")).alias("b_id"),
        "winner_id")
    out = pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(F.col("winner_id") == F.col("a_id")).alias("wins_a"),
        _count_if(F.col("winner_id") == F.col("b_id")).alias("wins_b"))
    return out.select("team_a", "team_b", F.col("games").cast("long").alias("games"),
                      "wins_a", "wins_b",
                      (F.col("games") - F.col("wins_a") - F.col("wins_b")).cast("long")
                      .alias("other"))


def toss_advantage(w: Warehouse) -> DataFrame:
    """Per season: decided matches, how often the toss winner won, and the share."""
    m = w.dim_match.where(F.col("season").isNotNull())
    decided = F.col("toss_winner_id").isNotNull() & F.col("winner_id").isNotNull()
    out = m.groupBy("season").agg(
        _count_if(decided).alias("decided"),
        _count_if(decided & (F.col("toss_winner_id") == F.col("winner_id"))).alias("toss_won"))
    return out.select("season", "decided", "toss_won",
                      round_ratio_half_up(F.lit(100) * F.col("toss_won"), F.col("decided"), 1)
                      .alias("toss_win_pct"))


def wicket_kinds_by_season(w: Warehouse) -> DataFrame:
    """Wickets per (season, dismissal kind); NULL season and NULL kind are groups."""
    per_match = (w.fact_deliveries.where(F.col("is_wicket"))
                 .groupBy("match_id", "wicket_type").agg(F.count(F.lit(1)).alias("n")))
    return (per_match.join(w.dim_match.select("match_id", "season"), "match_id")
            .groupBy("season", "wicket_type")
            .agg(F.sum("n").cast("long").alias("wickets")))


# ------------------------------------------------------------ approximations

def approx_distinct_batters_by_season(w: Warehouse, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct batters per season, from mergeable HLL sketches.

    One sketch per match is built next to the data, joined to its season and
    merged; only sketches (a few hundred bytes to 16 KB each) move, never the
    batter ids.  With ``lg_config_k = 14`` the relative standard error is
    about 0.8%, and small counts are exact.
    """
    per_match = (w.fact_deliveries.where(F.col("batsman_id").isNotNull())
                 .groupBy("match_id").agg(F.hll_sketch_agg("batsman_id", lg_config_k)
                                          .alias("sketch")))
    seasons = w.dim_match.where(F.col("season").isNotNull()).select("match_id", "season")
    return (per_match.join(seasons, "match_id").groupBy("season")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("batters")))


def approx_match_total_quantiles(w: Warehouse, min_matches: int = 5,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of match totals per venue.

    Uses the same match totals, venues and threshold as ``venue_scoring``
    over all seasons.  ``percentile_approx`` keeps a mergeable summary per
    venue, so a venue hosting a large share of matches is summarised in
    parallel; its rank error is at most ``matches / accuracy``.
    """
    totals = match_run_totals(w).select("match_id", F.col("runs").alias("total"))
    placed = (totals.join(w.dim_match.where(F.col("venue_id").isNotNull())
                          .select("match_id", "venue_id"), "match_id")
              .join(w.dim_venue, "venue_id"))
    q = (placed.groupBy("venue_name")
         .agg(F.count(F.lit(1)).cast("long").alias("matches"),
              F.percentile_approx("total", [0.5, 0.9], accuracy).alias("q")))
    return (q.where(F.col("matches") >= min_matches)
            .select("venue_name", "matches", F.col("q")[0].cast("long").alias("p50_runs"),
                    F.col("q")[1].cast("long").alias("p90_runs")))


# --------------------------------------------------- from a stored warehouse

def batter_bowler_matchups(w: Warehouse) -> DataFrame:
    """Balls, runs off the bat and wickets of every batter against every bowler, by name.

    Balls are summed per pair of ids before names are attached, so neither a busy
    batter nor a busy bowler gathers raw rows in one task.
    """
    pairs = w.fact_deliveries.groupBy("batsman_id", "bowler_id").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("runs_scored").alias("runs"), _count_if(F.col("is_wicket")).alias("wickets"))
    batters = w.dim_player.select(F.col("player_id").alias("batsman_id"), F.col("player_name").alias("batter"))
    bowlers = w.dim_player.select(F.col("player_id").alias("bowler_id"), F.col("player_name").alias("bowler"))
    return (pairs.join(batters, "batsman_id").join(bowlers, "bowler_id").groupBy("batter", "bowler")
            .agg(F.sum("balls").alias("balls"), F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
                 F.sum("wickets").alias("wickets")))


def match_progress(w: Warehouse) -> DataFrame:
    """Score and wickets after every ball, and in the second innings the runs still needed to win."""
    balls = w.fact_deliveries.where(F.col("match_id").isNotNull() & F.col("inning").isNotNull())
    so_far = (Window.partitionBy("match_id", "inning")
              .orderBy(F.asc_nulls_last("over"), F.asc_nulls_last("ball"), F.asc("id"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = (balls.where(F.col("inning") == 1).groupBy("match_id")
             .agg((F.coalesce(F.sum("total_runs"), F.lit(0)) + 1).alias("target"))
             .withColumn("inning", F.lit(2)))
    scored = balls.select(
        "id", "match_id", "inning",
        F.coalesce(F.sum("total_runs").over(so_far), F.lit(0)).cast("long").alias("score"),
        F.count(F.when(F.col("is_wicket"), 1)).over(so_far).alias("wickets"))
    return scored.join(first, ["match_id", "inning"], "left").select(
        "id", "match_id", "inning", "score", "wickets", (F.col("target") - F.col("score")).alias("to_win"))


def _panel(df: DataFrame, panel: str, order: list[Column], name: str, value: str, sample: str | None) -> DataFrame:
    place = Window.partitionBy("season").orderBy(*order)
    return df.select("season", F.lit(panel).alias("panel"), F.row_number().over(place).alias("position"),
                     F.col(name).alias("name"), F.col(value).cast("double").alias("value"),
                     (F.col(sample) if sample else F.lit(None)).cast("long").alias("sample"))


def dashboard(w: Warehouse) -> DataFrame:
    """Every panel of the dashboard, for all seasons together and for each one, as rows.

    Panels are cut to a few rows per season before they are numbered.
    """
    def both(every: DataFrame, overall: DataFrame) -> DataFrame:
        return every.withColumn("season", F.col("season").cast("string")).unionByName(
            overall.withColumn("season", F.lit(ALL)))

    totals = both(kpis_every_season(w), kpis(w))
    names = ("matches", "runs", "wickets", "sixes")
    headline = totals.select("season", F.posexplode(F.array(*(
        F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names))).alias("at", "row"))
    parts = [
        headline.select("season", F.lit("kpis").alias("panel"), (F.col("at") + 1).alias("position"), "row.name",
                        "row.value", F.lit(None).cast("long").alias("sample")),
        _panel(both(top_run_scorers_every_season(w), top_run_scorers(w)), "top_run_scorers", _runs_order(),
               "player_name", "runs", None),
        _panel(both(bowling_economy_every_season(w), bowling_economy(w)), "bowling_economy", _economy_order(),
               "player_name", "economy", "balls"),
        _panel(both(team_win_pct_every_season(w), team_win_pct(w)), "team_win_pct",
               [F.desc("win_pct"), F.asc("team_name"), F.desc("games")], "team_name", "win_pct", "games"),
        _panel(both(venue_scoring_every_season(w), venue_scoring(w)), "venue_scoring", _venue_order(),
               "venue_name", "avg_runs", None),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
