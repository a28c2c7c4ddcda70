"""Reference SQL (DuckDB dialect) for the star schema, used to test the Spark jobs.

The SQL reads the raw feeds registered as views ``match_feed``, ``ball_feed``
and ``team_renames`` and restates every cleaning and keying rule in plain
set-based SQL: a single-node statement of what the distributed jobs must
return.  ``STAR_CTES`` defines the cleaned feeds and the five tables; each
constant below selects one result from them.
"""

from __future__ import annotations

from crease.schemas import BALL_CONTENT_COLUMNS, BALL_FEED, MATCH_FEED, MISSING_TOKENS
from pyspark.sql import types as T

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)

# Unicode White_Space plus U+001C..U+001F, in RE2 syntax.
_WS = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _quote(name: str) -> str:
    return f'"{name}"'


def _nulled(schema: T.StructType) -> str:
    cols = []
    for f in schema.fields:
        q = _quote(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(f"CASE WHEN {q} IN ({_TOKENS}) THEN NULL ELSE {q} END AS {q}")
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(f"timezone('UTC', {q}) AS {q}")
        else:
            cols.append(q)
    return ",\n    ".join(cols)


_CONTENT = ", ".join(_quote(c) for c in BALL_CONTENT_COLUMNS)

STAR_CTES = f"""
mf AS (
  SELECT
    {_nulled(MATCH_FEED)}
  FROM match_feed
),
bf AS (
  SELECT
    {_nulled(BALL_FEED)}
  FROM ball_feed
),
fm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn FROM mf
  ) WHERE rn = 1
),
cb AS (
  SELECT * FROM bf
  WHERE match_id IS NOT NULL AND batter IS NOT NULL AND bowler IS NOT NULL
),
db AS (
  SELECT min(line_no) AS line_no, {_CONTENT}, arg_min(ingested_at, line_no) AS ingested_at
  FROM cb GROUP BY {_CONTENT}
),
raw_teams AS (
  SELECT DISTINCT v AS raw_name FROM (
    SELECT unnest([team1, team2, toss_winner, winner]) AS v FROM fm
    UNION ALL SELECT unnest([batting_team, bowling_team]) FROM cb
  ) WHERE v IS NOT NULL
),
canon AS (
  SELECT r.raw_name, coalesce(tr.new_name, r.raw_name) AS canonical_name
  FROM raw_teams r LEFT JOIN team_renames tr ON r.raw_name = tr.old_name
),
team_src AS (
  SELECT DISTINCT v AS raw_name FROM (
    SELECT unnest([team1, team2]) AS v FROM fm
    UNION ALL SELECT unnest([batting_team, bowling_team]) FROM cb
  ) WHERE v IS NOT NULL
),
dim_team AS (
  SELECT CAST(row_number() OVER (ORDER BY team_name) AS INTEGER) AS team_id, team_name
  FROM (
    SELECT DISTINCT {_strip('c.canonical_name')} AS team_name
    FROM team_src s JOIN canon c ON s.raw_name = c.raw_name
  ) WHERE team_name <> ''
),
tmap AS (
  SELECT c.raw_name, t.team_id FROM canon c LEFT JOIN dim_team t ON c.canonical_name = t.team_name
),
dim_player AS (
  SELECT CAST(row_number() OVER (ORDER BY player_name) AS INTEGER) AS player_id, player_name
  FROM (
    SELECT DISTINCT {_strip('v')} AS player_name
    FROM (SELECT unnest([batter, bowler]) AS v FROM cb) WHERE v IS NOT NULL
  ) WHERE player_name <> ''
),
dim_venue AS (
  SELECT CAST(row_number() OVER (ORDER BY venue) AS INTEGER) AS venue_id, venue AS venue_name, city
  FROM (
    SELECT venue, city, row_number() OVER (PARTITION BY venue ORDER BY line_no) AS rn
    FROM fm WHERE venue IS NOT NULL
  ) WHERE rn = 1
),
fm_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches("date", '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS pdate,
    CASE WHEN regexp_matches(result_margin, '^ *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *$')
         THEN TRY_CAST(trim(result_margin) AS DECIMAL(38, 10)) END AS margin
  FROM fm
),
dim_match AS (
  SELECT
    f.id AS match_id,
    CAST(year(f.pdate) AS INTEGER) AS season,
    f.pdate AS "date",
    f.city,
    t1.team_id AS team1_id,
    t2.team_id AS team2_id,
    tt.team_id AS toss_winner_id,
    tw.team_id AS winner_id,
    v.venue_id,
    f.result,
    CASE WHEN lower(f.result) = 'runs' THEN
      CASE WHEN f.margin <> floor(f.margin) THEN error('fractional margin')
           ELSE CAST(f.margin AS INTEGER) END END AS win_by_runs,
    CASE WHEN lower(f.result) = 'wickets' THEN
      CASE WHEN f.margin <> floor(f.margin) THEN error('fractional margin')
           ELSE CAST(f.margin AS INTEGER) END END AS win_by_wickets
  FROM fm_parsed f
  LEFT JOIN tmap t1 ON f.team1 = t1.raw_name
  LEFT JOIN tmap t2 ON f.team2 = t2.raw_name
  LEFT JOIN tmap tt ON f.toss_winner = tt.raw_name
  LEFT JOIN tmap tw ON f.winner = tw.raw_name
  LEFT JOIN dim_venue v ON f.venue = v.venue_name
),
known_balls AS (
  SELECT * FROM db WHERE match_id IN (SELECT id FROM mf)
),
fact_deliveries AS (
  SELECT
    CAST(row_number() OVER (ORDER BY k.line_no) AS BIGINT) AS id,
    k.match_id, k.inning, k."over", k.ball,
    p1.player_id AS batsman_id,
    p2.player_id AS bowler_id,
    t1.team_id AS batting_team_id,
    t2.team_id AS bowling_team_id,
    k.batsman_runs AS runs_scored, k.extra_runs, k.total_runs,
    coalesce(k.is_wicket <> 0, true) AS is_wicket,
    k.dismissal_kind AS wicket_type
  FROM known_balls k
  LEFT JOIN dim_player p1 ON k.batter = p1.player_name
  LEFT JOIN dim_player p2 ON k.bowler = p2.player_name
  LEFT JOIN tmap t1 ON k.batting_team = t1.raw_name
  LEFT JOIN tmap t2 ON k.bowling_team = t2.raw_name
)
"""


def with_star(select: str, extra_ctes: str = "") -> str:
    """A full statement: the star CTEs, any ``extra_ctes``, then ``select``."""
    extra = ",\n" + extra_ctes if extra_ctes else ""
    return "WITH " + STAR_CTES + extra + "\n" + select


READ_MATCH_FEED_SQL = with_star("SELECT * FROM mf")
READ_BALL_FEED_SQL = with_star("SELECT * FROM bf")
FIRST_MATCH_ROWS_SQL = with_star("SELECT * FROM fm")
COMPLETE_BALLS_SQL = with_star("SELECT * FROM cb")
DISTINCT_BALLS_SQL = with_star(
    "SELECT " + ", ".join(_quote(f.name) for f in BALL_FEED.fields) + " FROM db")
CANONICAL_TEAM_NAMES_SQL = with_star("SELECT raw_name, canonical_name FROM canon")
DIM_TEAM_SQL = with_star("SELECT * FROM dim_team")
DIM_PLAYER_SQL = with_star("SELECT * FROM dim_player")
DIM_VENUE_SQL = with_star("SELECT * FROM dim_venue")
DIM_MATCH_SQL = with_star("SELECT * FROM dim_match")
FACT_DELIVERIES_SQL = with_star("SELECT * FROM fact_deliveries")
BUILD_STAR_SQL = with_star("""
SELECT 'dim_team' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM dim_team
UNION ALL SELECT 'dim_venue', count(*) FROM dim_venue
UNION ALL SELECT 'dim_player', count(*) FROM dim_player
UNION ALL SELECT 'dim_match', count(*) FROM dim_match
UNION ALL SELECT 'fact_deliveries', count(*) FROM fact_deliveries
""")

CSV_ROUND_TRIP_SQL = with_star("""
SELECT table_name, "rows", true AS identical FROM (
  SELECT 'dim_team' AS table_name, CAST(count(*) AS BIGINT) AS "rows" FROM dim_team
  UNION ALL SELECT 'dim_venue', count(*) FROM dim_venue
  UNION ALL SELECT 'dim_player', count(*) FROM dim_player
  UNION ALL SELECT 'dim_match', count(*) FROM dim_match
  UNION ALL SELECT 'fact_deliveries', count(*) FROM fact_deliveries
)
""")
