"""Reference SQL (DuckDB dialect) for the key, name and reference audits."""

from __future__ import annotations

from crease.plans.star_sql import with_star
from crease.schemas import FOREIGN_KEYS, NAME_COLUMNS, PRIMARY_KEYS, TABLE_ORDER

AUDIT_PRIMARY_KEYS_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{PRIMARY_KEYS[t]}' AS key_column, "
    f"CAST(count(*) FILTER (WHERE {PRIMARY_KEYS[t]} IS NULL) AS BIGINT) AS null_keys, "
    f"CAST((SELECT count(*) FROM (SELECT {PRIMARY_KEYS[t]} FROM {t} "
    f"WHERE {PRIMARY_KEYS[t]} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) "
    f"AS duplicate_keys FROM {t}"
    for t in TABLE_ORDER))

AUDIT_NOT_NULL_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values FROM {t}"
    for t, c in NAME_COLUMNS))

AUDIT_FOREIGN_KEYS_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, '{parent}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS unresolved FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})"
    for child, col, parent, key in FOREIGN_KEYS))
