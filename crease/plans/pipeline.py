"""The refresh pipeline: raw feeds → star schema → audited write → quality gate.

One Spark application runs the whole chain that a scheduler would otherwise
split into tasks: read the feeds (failing at once when one is missing),
build the five tables into a staging folder, audit keys, names and
references on that staged copy *before* writing, so that a bad build leaves
the previous warehouse untouched, replace all tables at once, and run every
quality check over the written tables.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame

from crease.plans import quality as Q
from crease.plans.star import Feeds, build_star, load_feeds, load_raw_feeds
from crease.session import remove_own_folder, scratch_dir
from crease.sources.feeds import read_team_renames
from crease.sources.warehouse import read_warehouse, write_warehouse


log = logging.getLogger(__name__)


class AuditFailed(Q.QualityCheckFailed):
    """A key, name or reference audit failed; nothing was written."""


class RefreshFailed(Q.QualityCheckFailed):
    """The tables were written but at least one quality check failed."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def refresh_warehouse(feeds: Feeds, location: str,
                      expect: Q.Expectations = Q.Expectations()) -> DataFrame:
    """Rebuild the warehouse at ``location`` and return its nine-row quality report.

    The five tables are built once into a staging folder under the
    session's checkpoint location; the audits and the final write read that
    staged copy, so the build from the raw feeds is never repeated.  Raises
    :class:`AuditFailed` before touching ``location`` when an audit finds a
    violation, and :class:`RefreshFailed` (carrying the report) after
    writing when any quality check fails.
    """
    built = build_star(feeds)
    spark = built.dim_team.sparkSession
    staging = scratch_dir(spark, "staged-warehouse")
    try:
        write_warehouse(built, staging, by_season=False)
        staged = read_warehouse(spark, staging)
        problems = Q.audit_violations(staged)
        if problems:
            raise AuditFailed("audit failed, warehouse left unchanged: " + "; ".join(problems))
        for table, rows in write_warehouse(staged, location).items():
            log.info("%s: %d rows written", table, rows)
    finally:
        remove_own_folder(spark, staging)
    stored = read_warehouse(spark, location)
    checks = Q.quality_report(stored, expect)
    rows = checks.collect()
    report = spark.createDataFrame(rows, checks.schema)
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise RefreshFailed("failed checks: " + ", ".join(failed), report)
    return report


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m crease.plans.pipeline FEEDS_FOLDER WAREHOUSE``.

    Exits with status 1 when an audit or a quality check fails.
    """
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("feeds", help="folder with match_feed, ball_feed, team_renames")
    parser.add_argument("warehouse", help="location of the five warehouse tables")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "raw-csv"],
                        help="raw-csv: match_feed.csv and ball_feed.csv as the scorer wrote them, without line numbers")
    parser.add_argument("--teams", type=int, default=Q.Expectations.teams,
                        help="expected number of teams")
    parser.add_argument("--seasons", type=int, default=Q.Expectations.seasons,
                        help="expected number of distinct seasons")
    args = parser.parse_args(argv)
    expect = Q.Expectations(teams=args.teams, seasons=args.seasons)
    from crease.session import build_session
    spark = build_session()
    try:
        if args.format == "raw-csv":
            feeds = load_raw_feeds(spark, f"{args.feeds}/match_feed.csv", f"{args.feeds}/ball_feed.csv",
                                   read_team_renames(spark, f"{args.feeds}/team_renames.csv", "csv"))
        else:
            feeds = load_feeds(spark, args.feeds, args.format)
        report = refresh_warehouse(feeds, args.warehouse, expect)
        report.show(truncate=False)
        return 0
    except RefreshFailed as failure:
        failure.report.show(truncate=False)
        print(failure, file=sys.stderr)
        return 1
    except AuditFailed as failure:
        print(failure, file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())

