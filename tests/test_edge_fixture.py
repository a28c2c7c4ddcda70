"""A hand-written pair of feeds covering the tricky cleaning rules, with
expected tables worked out by hand.

All names here are made up for the test.  What each line exercises:
match line 3 re-sends id 2 (ignored); match 1 has a token city and a
margin written 13.0; match 4 has a junk date and a token venue; ball line 2
repeats line 1 (dropped); line 4 differs from line 3 only in the fielder
(kept); line 6 has a padded batter (NULL key); line 7 has no batter
(dropped); line 8 has no wicket flag (counted as a wicket) and 8 runs off
the bat; line 9 names an unknown match but its names still get keys.
"""

from __future__ import annotations

import datetime

import pytest

from crease.plans import analytics as A
from crease.plans import quality as Q
from crease.plans.star import Feeds, Star, Warehouse
from crease.schemas import BALL_FEED, MATCH_FEED, TEAM_RENAMES
from crease.sources.feeds import null_token_strings

AT = datetime.datetime(2021, 5, 1, 12, 0, 0)

MATCH_LINES = [
    # line_no, id, season, city, date, team1, team2, toss_winner, winner, result, margin, venue
    (1, 1, "2007/08", "NA", "2008-04-18", "Harbor Daredevils", "Kings XI Marsh",
     "Kings XI Marsh", "Harbor Daredevils", "runs", "13.0", "North Park, East"),
    (2, 2, "2020/21", "Beta", "2020-10-01", "Marsh Kings", "Harbor Capitals",
     "Harbor Capitals", "Marsh Kings", "Wickets", "7", "North Park, East"),
    (3, 2, "2020/21", "Dup", "2020-10-02", "Ghost XI", "Harbor Capitals",
     "Ghost XI", "Ghost XI", "runs", "1", "Ghost Ground"),
    (4, 3, "2021", "Gamma", "2021-04-09", "Royal Challengers Bay", "Pine Supergiants",
     "Pine Supergiant", "NA", "no result", "NA", "Bay Oval"),
    (5, 4, "2021", "Delta", "not-a-date", "Harbor Capitals", "Royal Challengers Cove",
     "Harbor Capitals", "Harbor Capitals", "tie", "junk", "NA"),
]

BALL_LINES = [
    # line_no, match_id, inning, over, ball, batter, bowler, batting, bowling,
    # batsman_runs, extra_runs, total_runs, is_wicket, dismissal_kind, fielder
    (1, 1, 1, 0, 1, "Asha", "Zane", "Harbor Daredevils", "Kings XI Marsh", 6, 0, 6, 0, "NA", "NA"),
    (2, 1, 1, 0, 1, "Asha", "Zane", "Harbor Daredevils", "Kings XI Marsh", 6, 0, 6, 0, "NA", "NA"),
    (3, 1, 1, 0, 2, "Asha", "Zane", "Harbor Daredevils", "Kings XI Marsh", 0, 0, 0, 1, "caught", "Bo"),
    (4, 1, 1, 0, 2, "Asha", "Zane", "Harbor Daredevils", "Kings XI Marsh", 0, 0, 0, 1, "caught", "Cy"),
    (5, 2, 1, 0, 1, "de Wit", "Asha", "Marsh Kings", "Harbor Capitals", 4, 1, 5, 0, "NA", "NA"),
    (6, 2, 1, 0, 2, " Asha", "Zane", "Marsh Kings", "Harbor Capitals", 1, 0, 1, 0, "NA", "NA"),
    (7, 2, 1, 0, 3, "NA", "Zane", "Marsh Kings", "Harbor Capitals", 2, 0, 2, 0, "NA", "NA"),
    (8, 4, 1, 0, 1, "Bo", "Zane", "Harbor Capitals", "Royal Challengers Cove", 8, 0, 8, None, "NA", "NA"),
    (9, 99, 1, 0, 1, "Orphan", "Zane", "Zed XI", "Harbor Capitals", 6, 0, 6, 0, "NA", "NA"),
]

RENAMES = [
    ("Harbor Daredevils", "Harbor Capitals"),
    ("Kings XI Marsh", "Marsh Kings"),
    ("Pine Supergiants", "Pine Supergiant"),
    ("Royal Challengers Bay", "Royal Challengers Cove"),
]


def _match_row(line):
    no, mid, season, city, date, t1, t2, toss, win, result, margin, venue = line
    values = dict(line_no=no, id=mid, season=season, city=city, date=date, team1=t1, team2=t2,
                  toss_winner=toss, winner=win, result=result, result_margin=margin,
                  venue=venue, ingested_at=AT)
    return tuple(values.get(f.name) for f in MATCH_FEED.fields)


def _ball_row(line):
    (no, mid, inning, over, ball, batter, bowler, bat, bowl, runs, extras, total, wicket,
     kind, fielder) = line
    values = dict(line_no=no, match_id=mid, inning=inning, over=over, ball=ball, batter=batter,
                  bowler=bowler, batting_team=bat, bowling_team=bowl, batsman_runs=runs,
                  extra_runs=extras, total_runs=total, is_wicket=wicket, dismissal_kind=kind,
                  fielder=fielder, ingested_at=AT)
    return tuple(values.get(f.name) for f in BALL_FEED.fields)


@pytest.fixture(scope="module")
def star(spark):
    feeds = Feeds(
        match_feed=null_token_strings(spark.createDataFrame([_match_row(m) for m in MATCH_LINES],
                                                            MATCH_FEED)),
        ball_feed=null_token_strings(spark.createDataFrame([_ball_row(b) for b in BALL_LINES],
                                                           BALL_FEED)),
        team_renames=spark.createDataFrame(RENAMES, TEAM_RENAMES),
    )
    return Star(feeds)


@pytest.fixture(scope="module")
def warehouse(star):
    return star


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_dim_team(star):
    assert rows(star.dim_team, ["team_id"]) == [
        (1, "Harbor Capitals"), (2, "Marsh Kings"), (3, "Pine Supergiant"),
        (4, "Royal Challengers Cove"), (5, "Zed XI")]


def test_dim_player_orders_by_code_point(star):
    assert rows(star.dim_player, ["player_id"]) == [
        (1, "Asha"), (2, "Bo"), (3, "Orphan"), (4, "Zane"), (5, "de Wit")]


def test_dim_venue_keeps_first_city_even_when_missing(star):
    assert rows(star.dim_venue, ["venue_id"]) == [(1, "Bay Oval", "Gamma"),
                                                  (2, "North Park, East", None)]


def test_dim_match(star):
    d = datetime.date
    assert rows(star.dim_match, ["match_id"]) == [
        (1, 2008, d(2008, 4, 18), None, 1, 2, 2, 1, 2, "runs", 13, None),
        (2, 2020, d(2020, 10, 1), "Beta", 2, 1, 1, 2, 2, "Wickets", None, 7),
        (3, 2021, d(2021, 4, 9), "Gamma", 4, 3, 3, None, 1, "no result", None, None),
        (4, None, None, "Delta", 1, 4, 1, 1, None, "tie", None, None),
    ]


def test_fact_deliveries(star):
    assert rows(star.fact_deliveries, ["id"]) == [
        (1, 1, 1, 0, 1, 1, 4, 1, 2, 6, 0, 6, False, None),
        (2, 1, 1, 0, 2, 1, 4, 1, 2, 0, 0, 0, True, "caught"),
        (3, 1, 1, 0, 2, 1, 4, 1, 2, 0, 0, 0, True, "caught"),
        (4, 2, 1, 0, 1, 5, 1, 2, 1, 4, 1, 5, False, None),
        (5, 2, 1, 0, 2, None, 4, 2, 1, 1, 0, 1, False, None),
        (6, 4, 1, 0, 1, 2, 4, 1, 4, 8, 0, 8, True, None),
    ]


def test_seasons(warehouse):
    assert rows(A.seasons(warehouse)) == [(2008,), (2020,), (2021,)]


@pytest.mark.parametrize("season,expected", [
    ("All", (4, 20, 3, 1)), (2008, (1, 6, 2, 1)), (2020, (1, 6, 0, 0)),
    (2021, (1, 0, 0, 0)), (1999, (0, 0, 0, 0))])
def test_kpis(warehouse, season, expected):
    assert rows(A.kpis(warehouse, season)) == [expected]


def test_top_run_scorers(warehouse):
    assert rows(A.top_run_scorers(warehouse)) == [("Bo", 8), ("Asha", 6), ("de Wit", 4)]


def test_bowling_economy_with_low_threshold(warehouse):
    assert rows(A.bowling_economy(warehouse, min_balls=1)) == [("Zane", 18.0, 5),
                                                              ("Asha", 30.0, 1)]


def test_team_win_pct_with_low_threshold(warehouse):
    assert rows(A.team_win_pct(warehouse, min_games=1)) == [
        ("Harbor Capitals", 66.7, 3), ("Marsh Kings", 50.0, 2),
        ("Pine Supergiant", 0.0, 1), ("Royal Challengers Cove", 0.0, 2)]


def test_venue_scoring_with_low_threshold(warehouse):
    assert rows(A.venue_scoring(warehouse, min_matches=1)) == [("North Park, East", 6.0)]


def test_default_thresholds_leave_nothing(warehouse):
    assert A.bowling_economy(warehouse).count() == 0
    assert A.team_win_pct(warehouse).count() == 0
    assert A.venue_scoring(warehouse).count() == 0


def test_quality_values(warehouse):
    report = {r["check_name"]: (r["value"], r["passed"]) for r in Q.quality_report(warehouse).collect()}
    assert [report[k][0] for k in [
        "check_fact_not_empty", "check_match_not_empty", "check_team_count",
        "check_orphan_match", "check_orphan_batsman", "check_null_batsman",
        "check_null_bowler", "check_runs_range", "check_season_count"]] == [6, 4, 5, 0, 1, 1, 0, 1, 3]
    failing = {k for k, (_, ok) in report.items() if not ok}
    assert failing == {"check_team_count", "check_orphan_batsman", "check_null_batsman",
                       "check_runs_range", "check_season_count"}


def test_fractional_margin_fails_the_build(spark):
    lines = [list(m) for m in MATCH_LINES[:1]]
    lines[0][10] = "13.5"
    feeds = Feeds(
        match_feed=null_token_strings(spark.createDataFrame([_match_row(m) for m in lines],
                                                            MATCH_FEED)),
        ball_feed=null_token_strings(spark.createDataFrame([_ball_row(BALL_LINES[0])], BALL_FEED)),
        team_renames=spark.createDataFrame(RENAMES, TEAM_RENAMES),
    )
    with pytest.raises(Exception, match="fractional margin"):
        Star(feeds).dim_match.collect()
