"""Warehouse quality checks and key audits.

Parquet tables accept no key constraints, so the guarantees a relational
warehouse would enforce at insert are re-expressed as audit jobs that run
before the write, and the nine quality checks run after it.  Each check is a
name, one number computed on the cluster, and a predicate; only the small
report reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.plans.star import Warehouse
from crease.schemas import FOREIGN_KEYS, NAME_COLUMNS, PRIMARY_KEYS, TABLE_ORDER


class QualityCheckFailed(RuntimeError):
    """At least one quality check or audit did not pass."""


@dataclass(frozen=True)
class Expectations:
    """Expected values of the checks, with the defaults of the league feed."""

    teams: int = 15
    seasons: int = 17
    min_runs: int = 0
    max_runs: int = 7


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def key_census(w: Warehouse, columns: list[tuple[str, str]]) -> DataFrame:
    """What a scan of the given key columns, (table, column), tells; each table is read once.

    One row per column that has rows: ``table_name``, ``column_name``, ``null_rows``,
    ``repeated_values`` (held by more than one row) and ``unresolved``, the rows whose
    value is no key of the table it refers to.  Rows are counted per value first, so
    a value on a large share of them is one row in the join.
    """
    parents = {(child, column): parent for child, column, parent, _ in FOREIGN_KEYS}
    values = []
    for table in TABLE_ORDER:
        own = [c for t, c in columns if t == table]
        if own:
            values.append(getattr(w, table).select(F.inline(F.array(*(F.struct(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(parents.get((table, c))).cast("string").alias("parent_table"),
                F.col(c).cast("long").alias("value")) for c in own)))))
    counted = _union(values).groupBy("table_name", "column_name", "parent_table", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    keys = [getattr(w, parent).select(F.lit(parent).alias("parent_table"), F.col(PRIMARY_KEYS[parent]).cast("long")
                                      .alias("value"), F.lit(True).alias("known")).distinct()
            for parent in sorted({parents[c] for c in columns if c in parents})]
    if keys:
        counted = counted.join(_union(keys), ["parent_table", "value"], "left")
    else:
        counted = counted.withColumn("known", F.lit(None).cast("boolean"))

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).cast("long")

    there = F.col("value").isNotNull()
    return counted.groupBy("table_name", "column_name").agg(
        rows_where(~there).alias("null_rows"), _count_if(there & (F.col("rows") > 1)).alias("repeated_values"),
        rows_where(there & F.col("parent_table").isNotNull() & F.col("known").isNull()).alias("unresolved"))


# Quality checks that follow from the census: name, fact column, and the figure that must be 0.
_KEY_CHECKS = [
    ("check_orphan_match", "match_id", "null_rows + unresolved"),
    ("check_orphan_batsman", "batsman_id", "null_rows + unresolved"),
    ("check_null_batsman", "batsman_id", "null_rows"),
    ("check_null_bowler", "bowler_id", "null_rows"),
]


def _census_rows(w: Warehouse, checks: list[tuple[str, str, str, str]]) -> DataFrame:
    """Report rows of checks given as (name, table, column, figure); all figures come from one census."""
    census = key_census(w, list(dict.fromkeys((table, column) for _, table, column, _ in checks)))
    spark = w.dim_team.sparkSession
    listed = spark.createDataFrame(checks, "check_name string, table_name string, column_name string, figure string")
    figures = {figure for *_, figure in checks}
    value = F.coalesce(*(F.when(F.col("figure") == f, F.expr(f)) for f in sorted(figures)), F.lit(0)).cast("long")
    # A column of an empty table has no row in the census, and nothing is wrong with it.
    return (listed.join(census, ["table_name", "column_name"], "left")
            .select("check_name", value.alias("value"), (value == 0).alias("passed")))


def _value_rows(w: Warehouse, expect: Expectations) -> DataFrame:
    """Report rows of the checks that are no matter of keys; each table is read once."""
    def rows(values: DataFrame, checks: dict[str, Column]) -> DataFrame:
        return values.select(F.inline(F.array(*(F.struct(
            F.lit(name).alias("check_name"), F.col(name).cast("long").alias("value"), passed.alias("passed"))
            for name, passed in checks.items()))))

    v = F.col
    outside = (v("runs_scored") < expect.min_runs) | (v("runs_scored") > expect.max_runs)
    return _union([
        rows(w.fact_deliveries.agg(F.count(F.lit(1)).alias("check_fact_not_empty"),
                                   _count_if(outside).alias("check_runs_range")),
             {"check_fact_not_empty": v("check_fact_not_empty") > 0, "check_runs_range": v("check_runs_range") == 0}),
        rows(w.dim_match.agg(F.count(F.lit(1)).alias("check_match_not_empty"),
                             F.count_distinct("season").alias("check_season_count")),
             {"check_match_not_empty": v("check_match_not_empty") > 0,
              "check_season_count": v("check_season_count") == expect.seasons}),
        rows(w.dim_team.agg(F.count(F.lit(1)).alias("check_team_count")),
             {"check_team_count": v("check_team_count") == expect.teams}),
    ])


def quality_report(w: Warehouse, expect: Expectations = Expectations()) -> DataFrame:
    """The nine checks: ``check_name``, ``value``, ``passed``.  All checks always run.

    The fact is read twice: once for its values and once for its keys.  A NULL
    key counts as an orphan.
    """
    return _value_rows(w, expect).unionByName(_census_rows(
        w, [(name, "fact_deliveries", column, figure) for name, column, figure in _KEY_CHECKS]))


def audit_primary_keys(w: Warehouse) -> DataFrame:
    """Per table: NULL keys, and distinct key values held by more than one row."""
    parts = []
    for table in TABLE_ORDER:
        key = PRIMARY_KEYS[table]
        df = getattr(w, table)
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("null_keys"),
            _count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                 "null_keys", "duplicate_keys"))
    return _union(parts)


def audit_not_null(w: Warehouse) -> DataFrame:
    """The three dimension name columns: rows where the name is NULL."""
    return _union([
        getattr(w, table).agg(_count_if(F.col(column).isNull()).alias("null_values"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                "null_values")
        for table, column in NAME_COLUMNS
    ])


def audit_foreign_keys(w: Warehouse) -> DataFrame:
    """The ten foreign keys: rows with a non-NULL value that matches no parent key."""
    listed = w.dim_team.sparkSession.createDataFrame(
        [(child, column, parent) for child, column, parent, _ in FOREIGN_KEYS],
        "table_name string, column_name string, parent_table string")
    census = key_census(w, [(child, column) for child, column, _, _ in FOREIGN_KEYS])
    return listed.join(census, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "parent_table", F.coalesce("unresolved", F.lit(0)).cast("long").alias("unresolved"))


def validate_warehouse(w: Warehouse, expect: Expectations = Expectations()) -> DataFrame:
    """The nine quality checks and all 18 key, name and reference constraints, one row each.

    The fact is read twice, once for its values and once for all of its keys.
    """
    checks = [(name, "fact_deliveries", column, figure) for name, column, figure in _KEY_CHECKS]
    checks += [(f"primary_key {table}.{key}", table, key, "null_rows + repeated_values")
               for table, key in PRIMARY_KEYS.items()]
    checks += [(f"foreign_key {child}.{column}", child, column, "unresolved") for child, column, _, _ in FOREIGN_KEYS]
    names = audit_not_null(w).select(
        F.concat(F.lit("not_null "), "table_name", F.lit("."), "column_name").alias("check_name"),
        F.col("null_values").alias("value"), (F.col("null_values") == 0).alias("passed"))
    return _union([_value_rows(w, expect), _census_rows(w, checks), names])


def audit_violations(w: Warehouse) -> list[str]:
    """Run the three audits and describe every violation; empty when all pass."""
    problems = []
    for row in audit_primary_keys(w).collect():
        if row["null_keys"] or row["duplicate_keys"]:
            problems.append(f"{row['table_name']}.{row['key_column']}: {row['null_keys']} NULL,"
                            f" {row['duplicate_keys']} duplicated")
    for row in audit_not_null(w).collect():
        if row["null_values"]:
            problems.append(f"{row['table_name']}.{row['column_name']}: {row['null_values']} NULL")
    for row in audit_foreign_keys(w).collect():
        if row["unresolved"]:
            problems.append(f"{row['table_name']}.{row['column_name']} -> {row['parent_table']}:"
                            f" {row['unresolved']} unresolved")
    return problems


def failed_checks(report: DataFrame) -> list[str]:
    """Names of the checks of a collected report that did not pass."""
    return [row["check_name"] for row in report.collect() if not row["passed"]]


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckFailed` if any check of ``report`` failed.

    The report (nine rows) is materialised once; the returned DataFrame holds
    those same rows, so callers can still show it.
    """
    rows = report.collect()
    failed = [row["check_name"] for row in rows if not row["passed"]]
    if failed:
        raise QualityCheckFailed("failed checks: " + ", ".join(failed))
    return report.sparkSession.createDataFrame(rows, report.schema)
