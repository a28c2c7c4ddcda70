"""Repair a stored warehouse so that it passes its validation.

Names registered twice become one, references follow, and deliveries that cannot
be mended are set aside with the reason.  The warehouse itself is only read.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.quality import Expectations, validate_warehouse
from crease.plans.star import Warehouse
from crease.schemas import FOREIGN_KEYS

log = logging.getLogger(__name__)

# Runs that a batter can score off one ball.
RUNS = (0, 7)
_NAMES = {"dim_team": ("team_id", "team_name"), "dim_venue": ("venue_id", "venue_name"),
          "dim_player": ("player_id", "player_name")}


@dataclass(frozen=True)
class Repair:
    """The repaired tables, the deliveries set aside as they were, each with its ``reason``, and the validation."""

    warehouse: Warehouse
    set_aside: DataFrame
    report: DataFrame


def _kept_ids(dim: DataFrame, key: str, name: str) -> DataFrame:
    """Every id with the smallest id of its exact name; a NULL name is like no other."""
    same_name = F.min(key).over(Window.partitionBy(name))
    return dim.select(F.col(key).alias("_old"), F.when(F.col(name).isNull(), F.col(key)).otherwise(same_name).alias("_new"))


def _mend(df: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """``df`` with each reference to a name replaced by the id that stays, or by NULL if it has no row."""
    for child, column, parent, _ in FOREIGN_KEYS:
        if child == table and parent in kept:
            place = [F.col("_new").alias(c) if c == column else F.col(c) for c in df.columns]
            df = df.join(kept[parent], F.col(column) == F.col("_old"), "left").select(*place)
    return df


def _check(fact: DataFrame, dim_match: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """Every delivery with mended references, the ``stored`` row and why it is broken, NULL if it is not."""
    mended = _mend(fact.withColumn("stored", F.struct(*fact.columns)), "fact_deliveries", kept)
    known = dim_match.select(F.col("match_id").alias("_match"))
    return (mended.join(known, F.col("match_id") == F.col("_match"), "left")
            .withColumn("reason", F.when(F.col("_match").isNull(), "match").when(F.col("batsman_id").isNull(), "batter")
                        .when(F.col("bowler_id").isNull(), "bowler")
                        .when(~F.col("runs_scored").between(*RUNS), "runs"))
            .drop("_match"))


def repair_warehouse(w: Warehouse, location: str, expect: Expectations = Expectations()) -> Repair:
    """Write the repaired tables of ``w``, the deliveries set aside and the validation report to a new ``location``.

    A delivery is set aside for the first of these that applies: its ``match``,
    ``batter`` or ``bowler`` is missing, its ``runs`` cannot be, or it is a
    ``duplicate``, equal in all but its id to one with a smaller id.  Copies are
    found by a grouped minimum, so a delivery repeated any number of times costs
    one row per task.
    """
    spark = w.dim_team.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{location}/{name}")
        return spark.read.parquet(f"{location}/{name}")

    kept = {table: _kept_ids(getattr(w, table), *columns) for table, columns in _NAMES.items()}
    tables = {}
    for table, (key, _) in _NAMES.items():
        own = kept[table].where(F.col("_old") == F.col("_new")).select(F.col("_old").alias(key))
        tables[table] = stored(getattr(w, table).join(own, key, "left_semi"), table)
    tables["dim_match"] = stored(_mend(w.dim_match, "dim_match", kept), "dim_match")

    fact = w.fact_deliveries
    checked = stored(_check(fact, w.dim_match, kept), "checked_deliveries")
    sound = checked.where(F.col("reason").isNull())
    content = [c for c in fact.columns if c != "id"]
    first = sound.groupBy(*content).agg(F.min("id").alias("id")).select(*fact.columns)
    tables["fact_deliveries"] = stored(first, "fact_deliveries")
    copies = sound.join(tables["fact_deliveries"].select("id"), "id", "left_anti").withColumn("reason", F.lit("duplicate"))
    set_aside = stored(checked.where(F.col("reason").isNotNull()).unionByName(copies).select("stored.*", "reason"),
                       "set_aside")

    repaired = Warehouse(**tables)
    report = stored(validate_warehouse(repaired, expect), "validation")
    for row in report.where(~F.col("passed")).collect():
        log.warning("%s still fails after the repair: %s", row["check_name"], row["value"])
    return Repair(repaired, set_aside, report)
