"""Reference SQL (DuckDB dialect) for the diagnostics."""

from __future__ import annotations

from crease.plans.star_sql import with_star
from crease.schemas import BALL_CONTENT_COLUMNS, BALL_FEED, MATCH_CONTENT_COLUMNS, MATCH_FEED
from crease.schemas import MISSING_TOKENS
from pyspark.sql import types as T

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_CONTENT = ", ".join(f'"{c}"' for c in BALL_CONTENT_COLUMNS)

REJECTED_BALLS_SQL = with_star(f"""
SELECT line_no, match_id, 'missing_field' AS reason FROM bf
WHERE match_id IS NULL OR batter IS NULL OR bowler IS NULL
UNION ALL
SELECT line_no, match_id, CASE WHEN rn > 1 THEN 'duplicate' ELSE 'orphan' END
FROM (
  SELECT line_no, match_id, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY line_no) AS rn
  FROM cb
) WHERE rn > 1 OR match_id NOT IN (SELECT id FROM mf)
""")

_CHANGED = ", ".join(
    f"CASE WHEN m.\"{c}\" IS DISTINCT FROM f.\"{c}\" THEN '{c}' END" for c in MATCH_CONTENT_COLUMNS)

REJECTED_MATCHES_SQL = with_star(f"""
SELECT m.line_no, m.id, f.line_no AS kept_line_no, concat_ws(',', {_CHANGED}) AS changed
FROM mf m JOIN fm f ON m.id = f.id
WHERE m.line_no <> f.line_no
""")

MATCH_FIELD_WARNINGS_SQL = with_star("""
SELECT id AS match_id, 'date' AS field, "date" AS raw_value FROM fm_parsed
WHERE "date" IS NOT NULL AND pdate IS NULL
UNION ALL
SELECT id, 'result_margin', result_margin FROM fm_parsed
WHERE result_margin IS NOT NULL
  AND NOT regexp_matches(result_margin, '^ *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *$')
""")

_MATCH_ROLES = "\n  UNION ALL\n  ".join(
    f"SELECT '{r}' AS role, c.canonical_name AS name FROM fm "
    f"JOIN dim_match d ON fm.id = d.match_id JOIN canon c ON fm.{r} = c.raw_name "
    f"WHERE d.{r}_id IS NULL"
    for r in ("team1", "team2", "toss_winner", "winner"))

UNRESOLVED_NAMES_SQL = with_star(f"""
SELECT role, name, count(*) AS occurrences FROM (
  {_MATCH_ROLES}
  UNION ALL
  SELECT 'batter', k.batter FROM known_balls k
  LEFT JOIN dim_player p ON k.batter = p.player_name WHERE p.player_id IS NULL
  UNION ALL
  SELECT 'bowler', k.bowler FROM known_balls k
  LEFT JOIN dim_player p ON k.bowler = p.player_name WHERE p.player_id IS NULL
  UNION ALL
  SELECT 'batting_team', c.canonical_name FROM known_balls k
  JOIN canon c ON k.batting_team = c.raw_name
  LEFT JOIN dim_team t ON c.canonical_name = t.team_name WHERE t.team_id IS NULL
  UNION ALL
  SELECT 'bowling_team', c.canonical_name FROM known_balls k
  JOIN canon c ON k.bowling_team = c.raw_name
  LEFT JOIN dim_team t ON c.canonical_name = t.team_name WHERE t.team_id IS NULL
) GROUP BY role, name
""")

RUN_SUM_MISMATCHES_SQL = with_star("""
SELECT id, match_id, runs_scored, extra_runs, total_runs FROM fact_deliveries
WHERE runs_scored IS NOT NULL AND extra_runs IS NOT NULL AND total_runs IS NOT NULL
  AND total_runs <> runs_scored + extra_runs
""")

VENUE_CITY_CONFLICTS_SQL = with_star("""
SELECT p.venue_name, v.city AS kept_city, p.cities, p.matches FROM (
  SELECT venue AS venue_name, count(DISTINCT city) AS cities, count(*) AS matches
  FROM fm WHERE venue IS NOT NULL GROUP BY venue
) p LEFT JOIN dim_venue v ON p.venue_name = v.venue_name
WHERE p.cities >= 2 OR (p.cities >= 1 AND v.city IS NULL)
""")

LATE_BALL_REPORT_SQL = with_star("""
SELECT d.match_id, count(*) AS late_balls, max(b.ingested_at) AS last_arrival
FROM db b JOIN dim_match d ON b.match_id = d.match_id
WHERE d."date" IS NOT NULL AND b.ingested_at >= CAST(d."date" + INTERVAL 2 DAY AS TIMESTAMP)
GROUP BY d.match_id
""")


def _profile(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        q = f'"{f.name}"'
        tokens = (f"count(*) FILTER (WHERE {q} IN ({_TOKENS}))"
                  if isinstance(f.dataType, T.StringType) else "0")
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS \"rows\", "
            f"count(*) - count({q}) AS nulls, CAST({tokens} AS BIGINT) AS tokens, "
            f"count(DISTINCT {q}) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


FEED_PROFILE_SQL = (_profile("match_feed", MATCH_FEED) + "\nUNION ALL\n"
                    + _profile("ball_feed", BALL_FEED))
