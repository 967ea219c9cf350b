"""What late entries have changed: two versions of a keyed table, compared column by column."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondline.functions.timegrid import ts_lit
from bondline.plans.features import bond_feature_table
from bondline.settings import VALIDATION_CUTOFF
from bondline.sources.tables import PlantTables, TablesKnownAt


def differs(known: Column, final: Column, kind: str, tolerance: float) -> Column:
    """Whether two values differ: numbers by more than ``tolerance`` of the larger one, nulls from all but null."""
    if kind not in ("double", "float"):
        return ~known.eqNullSafe(final)
    apart = F.abs(known - final) > tolerance * F.greatest(F.abs(known), F.abs(final))
    both_nan = F.isnan(known) & F.isnan(final)
    return (known.isNull() != final.isNull()) | F.coalesce(apart & ~both_nan, F.lit(False))


def compare_versions(known: DataFrame, final: DataFrame, keys: Sequence[str], show: Sequence[str] = (), tolerance: float = 1e-9) -> DataFrame:
    """One row per key whose row was added, removed or changed between two versions of a table.

    Both have the same columns and one row per key. ``show`` lists columns to return as they were known and as
    they are; ``changed_columns`` names those that differ, in order, for rows that both versions have.

    The versions are stacked and collapsed by key: one shuffle, and no key can be hot.
    """
    values = sorted(c for c in known.columns if c not in keys)
    sides = [t.select(*keys, F.struct(*values).alias(name)) for name, t in (("known", known), ("final", final))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(
        *(F.first(side, ignorenulls=True).alias(side) for side in ("known", "final"))
    )
    kinds = dict(known.dtypes)
    changed = F.array_compact(F.array(*(
        F.when(differs(F.col(f"known.{c}"), F.col(f"final.{c}"), kinds[c], tolerance), F.lit(c)) for c in values
    )))
    change = F.when(F.col("known").isNull(), "added").when(F.col("final").isNull(), "removed").when(F.size(changed) > 0, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *keys, "change",
        *(F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in show for side in ("known", "final")),
        F.when(F.col("change") == "changed", changed).alias("changed_columns"),
    )


def feature_revision_log_job(spark: SparkSession, root: str, cutoff: dt.datetime = VALIDATION_CUTOFF) -> DataFrame:
    """Feature rows before ``cutoff`` that readings entered since then have added, removed or changed."""
    versions = (bond_feature_table(t).where(F.col("bucket") < ts_lit(cutoff)) for t in (TablesKnownAt(spark, root, cutoff), PlantTables(spark, root)))
    return compare_versions(*versions, ["site", "bucket"], show=["target", "label"])
