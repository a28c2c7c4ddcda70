"""Declared schemas of the raw feeds and the warehouse tables.

Feeds are always read with these schemas, never inferred, so that a changed
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Values that a scorer's file uses for "missing"; a STRING value equal to one
# of them (exactly, case-sensitive, untrimmed) is read as NULL.  These are the
# default missing-value markers of the pandas CSV reader.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(), "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


MATCH_FEED = _schema(
    "line_no BIGINT, id BIGINT, season STRING, city STRING, date STRING, "
    "match_type STRING, player_of_match STRING, venue STRING, team1 STRING, "
    "team2 STRING, toss_winner STRING, toss_decision STRING, winner STRING, "
    "result STRING, result_margin STRING, target_runs INT, target_overs DOUBLE, "
    "super_over STRING, method STRING, umpire1 STRING, umpire2 STRING, "
    "ingested_at TIMESTAMP"
)

BALL_FEED = _schema(
    "line_no BIGINT, match_id BIGINT, inning INT, over INT, ball INT, "
    "batter STRING, bowler STRING, non_striker STRING, batting_team STRING, "
    "bowling_team STRING, batsman_runs INT, extra_runs INT, total_runs INT, "
    "extras_type STRING, is_wicket INT, player_dismissed STRING, "
    "dismissal_kind STRING, fielder STRING, ingested_at TIMESTAMP"
)

TEAM_RENAMES = _schema("old_name STRING, new_name STRING")

FEEDS = {"match_feed": MATCH_FEED, "ball_feed": BALL_FEED, "team_renames": TEAM_RENAMES}

# Columns of a ball line that carry the scorer's content; line_no and
# ingested_at describe the delivery of the line, not the ball.
BALL_CONTENT_COLUMNS = [f.name for f in BALL_FEED.fields
                        if f.name not in ("line_no", "ingested_at")]
MATCH_CONTENT_COLUMNS = [f.name for f in MATCH_FEED.fields
                         if f.name not in ("line_no", "ingested_at")]

DIM_TEAM = _schema("team_id INT, team_name STRING")
DIM_VENUE = _schema("venue_id INT, venue_name STRING, city STRING")
DIM_PLAYER = _schema("player_id INT, player_name STRING")
DIM_MATCH = _schema(
    "match_id BIGINT, season INT, date DATE, city STRING, team1_id INT, "
    "team2_id INT, toss_winner_id INT, winner_id INT, venue_id INT, "
    "result STRING, win_by_runs INT, win_by_wickets INT"
)
FACT_DELIVERIES = _schema(
    "id BIGINT, match_id BIGINT, inning INT, over INT, ball INT, batsman_id INT, "
    "bowler_id INT, batting_team_id INT, bowling_team_id INT, runs_scored INT, "
    "extra_runs INT, total_runs INT, is_wicket BOOLEAN, wicket_type STRING"
)

# Warehouse tables in load order: parents before children.
WAREHOUSE = {
    "dim_team": DIM_TEAM,
    "dim_venue": DIM_VENUE,
    "dim_player": DIM_PLAYER,
    "dim_match": DIM_MATCH,
    "fact_deliveries": FACT_DELIVERIES,
}
TABLE_ORDER = list(WAREHOUSE)

PRIMARY_KEYS = {
    "dim_team": "team_id",
    "dim_venue": "venue_id",
    "dim_player": "player_id",
    "dim_match": "match_id",
    "fact_deliveries": "id",
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("dim_match", "team1_id", "dim_team", "team_id"),
    ("dim_match", "team2_id", "dim_team", "team_id"),
    ("dim_match", "toss_winner_id", "dim_team", "team_id"),
    ("dim_match", "winner_id", "dim_team", "team_id"),
    ("dim_match", "venue_id", "dim_venue", "venue_id"),
    ("fact_deliveries", "match_id", "dim_match", "match_id"),
    ("fact_deliveries", "batsman_id", "dim_player", "player_id"),
    ("fact_deliveries", "bowler_id", "dim_player", "player_id"),
    ("fact_deliveries", "batting_team_id", "dim_team", "team_id"),
    ("fact_deliveries", "bowling_team_id", "dim_team", "team_id"),
]

# Name columns that must never be NULL: (table, column).
NAME_COLUMNS = [
    ("dim_team", "team_name"),
    ("dim_venue", "venue_name"),
    ("dim_player", "player_name"),
]
