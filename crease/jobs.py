"""Runnable jobs: each reads the feeds in a folder and returns one DataFrame.

Every job has the signature ``job(spark, folder)``, where ``folder`` holds
``match_feed``, ``ball_feed`` and ``team_renames`` as Parquet.  Jobs that
write (warehouse refreshes, exports, quarantines, streams) put their output
in a new folder under the session's ``spark.checkpoint.dir``.

The analytical jobs fix the season the dashboard asks for most (2016); the
underlying functions in :mod:`crease.plans.analytics` take any season.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crease.plans import analytics as A
from crease.plans import diagnostics as D
from crease.plans import model as M
from crease.plans import pipeline as P
from crease.plans import players as L
from crease.plans import quality as Q
from crease.plans import repair as R
from crease.plans import sequences as S
from crease.plans.star import Star, Warehouse, load_feeds, table_row_counts
from crease.schemas import BALL_FEED, MATCH_FEED
from crease.session import scratch_dir
from crease.sources import jdbc as J
from crease.sources import warehouse as W
from crease.sources.feeds import read_table
from crease.sources.jdbc import JdbcTarget
from crease.sources.warehouse import write_table

SEASON = 2016


def _star(spark: SparkSession, folder: str) -> Star:
    return Star(load_feeds(spark, folder))


def _warehouse(spark: SparkSession, folder: str) -> Star:
    return _star(spark, folder)


# ---------------------------------------------------------------- the star

def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each of the five freshly built tables."""
    return table_row_counts(_warehouse(spark, folder).tables())


def dim_team(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_team


def dim_player(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_player


def dim_venue(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_venue


def dim_match(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_match


def fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_deliveries


def read_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load_feeds(spark, folder).match_feed


def read_ball_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load_feeds(spark, folder).ball_feed


def first_match_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).first_matches


def complete_balls(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).complete


def distinct_balls(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).distinct


def canonical_team_names(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).canonical_teams


# ------------------------------------------------------------- analytics

def seasons(spark: SparkSession, folder: str) -> DataFrame:
    return A.seasons(_warehouse(spark, folder))


def kpis_all(spark: SparkSession, folder: str) -> DataFrame:
    return A.kpis(_warehouse(spark, folder), A.ALL)


def kpis_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.kpis(_warehouse(spark, folder), SEASON)


def kpis_every_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.kpis_every_season(_warehouse(spark, folder))


def top_run_scorers_all(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_run_scorers(_warehouse(spark, folder), A.ALL)


def top_run_scorers_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_run_scorers(_warehouse(spark, folder), SEASON)


def top_run_scorers_every_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_run_scorers_every_season(_warehouse(spark, folder))


def bowling_economy_all(spark: SparkSession, folder: str) -> DataFrame:
    return A.bowling_economy(_warehouse(spark, folder), A.ALL)


def bowling_economy_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.bowling_economy(_warehouse(spark, folder), SEASON)


def bowling_economy_every_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.bowling_economy_every_season(_warehouse(spark, folder))


def team_win_pct_all(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_win_pct(_warehouse(spark, folder), A.ALL)


def team_win_pct_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_win_pct(_warehouse(spark, folder), SEASON)


def team_win_pct_every_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_win_pct_every_season(_warehouse(spark, folder))


def venue_scoring_all(spark: SparkSession, folder: str) -> DataFrame:
    return A.venue_scoring(_warehouse(spark, folder), A.ALL)


def venue_scoring_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.venue_scoring(_warehouse(spark, folder), SEASON)


def venue_scoring_every_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.venue_scoring_every_season(_warehouse(spark, folder))


def match_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.match_run_totals(_warehouse(spark, folder))


def innings_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return A.innings_scorecard(_warehouse(spark, folder))


def batter_season_runs(spark: SparkSession, folder: str) -> DataFrame:
    return A.batter_season_runs(_warehouse(spark, folder))


def bowler_season_figures(spark: SparkSession, folder: str) -> DataFrame:
    return A.bowler_season_figures(_warehouse(spark, folder))


def team_season_record(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_season_record(_warehouse(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return A.head_to_head(_warehouse(spark, folder))


def toss_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return A.toss_advantage(_warehouse(spark, folder))


def wicket_kinds_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.wicket_kinds_by_season(_warehouse(spark, folder))


# --------------------------------------------------------------- quality

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_report(_warehouse(spark, folder))


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.audit_primary_keys(_warehouse(spark, folder))


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.audit_not_null(_warehouse(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.audit_foreign_keys(_warehouse(spark, folder))


# ----------------------------------------------------------- diagnostics

def rejected_balls(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected ball lines, written to a quarantine table and read back."""
    out = scratch_dir(spark, "quarantine-balls")
    write_table(D.rejected_balls(_star(spark, folder)), out)
    return spark.read.parquet(out)


def rejected_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Ignored re-sent match lines, written to a quarantine table and read back."""
    out = scratch_dir(spark, "quarantine-matches")
    write_table(D.rejected_matches(_star(spark, folder)), out)
    return spark.read.parquet(out)


def match_field_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return D.match_field_warnings(_star(spark, folder))


def unresolved_names(spark: SparkSession, folder: str) -> DataFrame:
    return D.unresolved_names(_star(spark, folder))


def run_sum_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return D.run_sum_mismatches(_star(spark, folder))


def venue_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return D.venue_city_conflicts(_star(spark, folder))


def late_ball_report(spark: SparkSession, folder: str) -> DataFrame:
    return D.late_ball_report(_star(spark, folder))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    base = folder.rstrip("/")
    return D.feed_profile(read_table(spark, f"{base}/match_feed.parquet", MATCH_FEED),
                          read_table(spark, f"{base}/ball_feed.parquet", BALL_FEED))


# ----------------------------------------------------------------- sinks

def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse to a new location; rows per table, read back."""
    return W.full_refresh(_warehouse(spark, folder), scratch_dir(spark, "warehouse"))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return W.csv_round_trip(_warehouse(spark, folder), scratch_dir(spark, "csv-export"))


def _database(spark: SparkSession) -> JdbcTarget:
    """A new in-memory Derby database private to this JVM."""
    return JdbcTarget(spark, f"jdbc:derby:memory:{os.path.basename(scratch_dir(spark, 'crease'))};create=true")


def jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load into a database whose tables exist already."""
    target = _database(spark)
    target.create_tables()
    return J.jdbc_append(_warehouse(spark, folder), target)


def rebuild_database(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate and load all tables of a database; what each column is and holds."""
    return J.rebuild_database(_warehouse(spark, folder), _database(spark))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Audited refresh into a new location; the nine-row quality report.

    With these feeds some checks fail: the pipeline then raises after
    writing, and this job returns the report the failure carries.
    """
    try:
        return P.refresh_warehouse(load_feeds(spark, folder), scratch_dir(spark, "warehouse"))
    except P.RefreshFailed as failure:
        return failure.report


# ------------------------------------------------- sequences and estimates

def longest_win_streak(spark: SparkSession, folder: str) -> DataFrame:
    return S.longest_win_streak(_warehouse(spark, folder))


def approx_distinct_batters_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_batters_by_season(_warehouse(spark, folder))


def approx_match_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_match_total_quantiles(_warehouse(spark, folder))


def winner_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.winner_model(_warehouse(spark, folder))


# ------------------------------------------------------- stored warehouse

def _stored(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of another league, stored table by table under its own names."""
    names = {"dim_team": "stored_team", "dim_venue": "stored_venue", "dim_player": "stored_player",
             "dim_match": "stored_match", "fact_deliveries": "stored_delivery"}
    return Warehouse(**{table: spark.read.parquet(os.path.join(folder, f"{stored}.parquet"))
                        for table, stored in names.items()})


def validate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """All 27 checks of the stored warehouse; the command ``crease.plans.validate`` fails on them."""
    return Q.validate_warehouse(_stored(spark, folder))


def warehouse_queries(spark: SparkSession, folder: str) -> DataFrame:
    return A.dashboard(_stored(spark, folder))


def batter_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return A.batter_bowler_matchups(_stored(spark, folder))


def match_progress(spark: SparkSession, folder: str) -> DataFrame:
    return A.match_progress(_stored(spark, folder))


def batter_form(spark: SparkSession, folder: str) -> DataFrame:
    return L.batter_form(_stored(spark, folder))


def opponent_adjusted_rates(spark: SparkSession, folder: str) -> DataFrame:
    return L.opponent_adjusted_rates(_stored(spark, folder))


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write a repaired copy of the stored warehouse to a new location; its deliveries."""
    return R.repair_warehouse(_stored(spark, folder), scratch_dir(spark, "repaired")).warehouse.fact_deliveries
