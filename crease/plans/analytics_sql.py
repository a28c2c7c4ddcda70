"""Reference SQL (DuckDB dialect) for the analytical queries and rollups.

Each constant is a full statement over the raw feed views, built on the star
CTEs of :mod:`crease.plans.star_sql`.  Ratios are rounded half away from
zero in exact integer arithmetic, ``sign(n) * ((2k|n| + d) // 2d) / k``,
because rounding a binary double can land on the wrong side of a half.
"""

from __future__ import annotations

from crease.plans.star_sql import with_star

def _round(n: str, d: str, k: int) -> str:
    n = f"CAST({n} AS BIGINT)"
    d = f"CAST({d} AS BIGINT)"
    return (f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * {k} * abs({n}) + {d}) // (2 * {d}))"
            f" AS DOUBLE) / {float(k)} END)")


SEASONS_SQL = with_star(
    "SELECT DISTINCT season FROM dim_match WHERE season IS NOT NULL ORDER BY season")


BOWLER_SEASON_FIGURES_SQL = with_star(f"""
SELECT m.season, p.player_name, count(*) AS balls,
       CAST(sum(f.total_runs) AS BIGINT) AS runs_conceded,
       count(*) FILTER (WHERE f.is_wicket) AS wickets,
       {_round('6 * sum(f.total_runs)', 'count(*)', 100)} AS economy
FROM fact_deliveries f
JOIN dim_player p ON f.bowler_id = p.player_id
JOIN dim_match m ON f.match_id = m.match_id
GROUP BY m.season, p.player_name
""")

MATCH_RUN_TOTALS_SQL = with_star("""
SELECT match_id, count(*) AS deliveries,
       CAST(sum(total_runs) AS BIGINT) AS runs,
       CAST(sum(extra_runs) AS BIGINT) AS extras,
       count(*) FILTER (WHERE is_wicket) AS wickets,
       count(*) FILTER (WHERE runs_scored = 4) AS fours,
       count(*) FILTER (WHERE runs_scored = 6) AS sixes
FROM fact_deliveries GROUP BY match_id
""")

INNINGS_SCORECARD_SQL = with_star("""
SELECT match_id, inning, count(*) AS deliveries,
       CAST(sum(total_runs) AS BIGINT) AS runs,
       CAST(sum(extra_runs) AS BIGINT) AS extras,
       count(*) FILTER (WHERE is_wicket) AS wickets,
       max("over") AS last_over
FROM fact_deliveries GROUP BY match_id, inning
""")

BATTER_SEASON_RUNS_SQL = with_star("""
SELECT m.season, p.player_name,
       CAST(sum(f.runs_scored) AS BIGINT) AS runs, count(*) AS balls,
       count(*) FILTER (WHERE f.runs_scored = 4) AS fours,
       count(*) FILTER (WHERE f.runs_scored = 6) AS sixes
FROM fact_deliveries f
JOIN dim_player p ON f.batsman_id = p.player_id
JOIN dim_match m ON f.match_id = m.match_id
GROUP BY m.season, p.player_name
""")

HEAD_TO_HEAD_SQL = with_star("""
SELECT team_a, team_b, count(*) AS games,
       count(*) FILTER (WHERE winner_id = a_id) AS wins_a,
       count(*) FILTER (WHERE winner_id = b_id) AS wins_b,
       count(*) - count(*) FILTER (WHERE winner_id = a_id)
                - count(*) FILTER (WHERE winner_id = b_id) AS other
FROM (
  SELECT least(t1.team_name, t2.team_name) AS team_a,
         greatest(t1.team_name, t2.team_name) AS team_b,
         CASE WHEN t1.team_name < t2.team_name THEN m.team1_id ELSE m.team2_id END AS a_id,
         CASE WHEN t1.team_name < t2.team_name THEN m.team2_id ELSE m.team1_id END AS b_id,
         m.winner_id
  FROM dim_match m
  JOIN dim_team t1 ON m.team1_id = t1.team_id
  JOIN dim_team t2 ON m.team2_id = t2.team_id
  WHERE m.team1_id <> m.team2_id
)
GROUP BY team_a, team_b
""")

TOSS_ADVANTAGE_SQL = with_star(f"""
SELECT season, decided, toss_won, {_round('100 * toss_won', 'decided', 10)} AS toss_win_pct
FROM (
  SELECT season,
         count(*) FILTER (WHERE toss_winner_id IS NOT NULL AND winner_id IS NOT NULL) AS decided,
         count(*) FILTER (WHERE toss_winner_id = winner_id) AS toss_won
  FROM dim_match WHERE season IS NOT NULL GROUP BY season
)
""")

WICKET_KINDS_BY_SEASON_SQL = with_star("""
SELECT m.season, f.wicket_type, count(*) AS wickets
FROM fact_deliveries f JOIN dim_match m ON f.match_id = m.match_id
WHERE f.is_wicket
GROUP BY m.season, f.wicket_type
""")

LONGEST_WIN_STREAK_SQL = with_star("""
SELECT t.team_name, a.games, CAST(coalesce(b.longest, 0) AS BIGINT) AS longest_streak
FROM (SELECT team_id, count(*) AS games FROM team_games GROUP BY team_id) a
JOIN dim_team t ON a.team_id = t.team_id
LEFT JOIN (
  SELECT team_id, max(n) AS longest FROM (
    SELECT team_id, grp, count(*) AS n FROM runs WHERE win GROUP BY team_id, grp
  ) GROUP BY team_id
) b ON a.team_id = b.team_id
""", """
team_games AS (
  SELECT DISTINCT team_id, match_id, "date", coalesce(winner_id = team_id, false) AS win
  FROM (SELECT match_id, "date", winner_id, unnest([team1_id, team2_id]) AS team_id
        FROM dim_match WHERE "date" IS NOT NULL)
  WHERE team_id IS NOT NULL
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY "date", match_id)
          - row_number() OVER (PARTITION BY team_id, win ORDER BY "date", match_id) AS grp
  FROM team_games
)""")
