"""Validation units drawn by seed, the split of feature rows by whole units, and its audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.schema import KEY, SEED, VALIDATION_FRACTION

_HASH_BUCKET_SHIFT = 52  # 4096 hash buckets for the distributed ranking


def pick_validation_units(rows: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED,
                          key: str = KEY) -> DataFrame:
    """Exactly max(1, floor(n x fraction)) distinct units, the ones with the smallest seeded hash.

    The hash depends only on (seed, unit), so the set is independent of row order and partitioning.
    Ranking uses hash buckets with prefix counts, so no task sorts all units.
    """
    units = rows.select(key).distinct().withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    units = units.withColumn("_hb", F.shiftright("_h", _HASH_BUCKET_SHIFT))
    bt = units.groupBy("_hb").agg(F.count(F.lit(1)).alias("_c"))
    bt = bt.select("_hb", F.coalesce(F.sum("_c").over(
        Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    k = units.agg(F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) * F.lit(fraction))).alias("_k"))
    ranked = units.join(F.broadcast(bt), "_hb").withColumn(
        "_rank", F.col("_off") + F.row_number().over(Window.partitionBy("_hb").orderBy("_h", key)))
    return ranked.crossJoin(F.broadcast(k)).filter(F.col("_rank") <= F.col("_k")).select(key)


def split_by_unit(rows: DataFrame, validation_units: DataFrame, key: str = KEY) -> DataFrame:
    """Every row with split 'validation' when its unit is listed, else 'train'."""
    flagged = validation_units.select(key).distinct().withColumn("_v", F.lit(True))
    out = rows.join(flagged, key, "left")
    return out.withColumn("split", F.when(F.col("_v"), F.lit("validation")).otherwise(F.lit("train"))).drop("_v")


def train_validation(rows: DataFrame, validation_units: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """(training rows, validation rows) as an anti and a semi join on the unit."""
    val = validation_units.select(key).distinct()
    return rows.join(val, key, "left_anti"), rows.join(val, key, "left_semi")


def split_audit(all_rows: DataFrame, train_rows: DataFrame, validation_rows: DataFrame, key: str = KEY) -> DataFrame:
    """Unit counts of each side, units on both sides and units on neither side."""
    every = all_rows.select(key).distinct()
    tr = train_rows.select(key).distinct()
    va = validation_rows.select(key).distinct()
    overlap = tr.intersect(va)
    missing = every.subtract(tr.union(va))
    counts = [every.agg(F.count(F.lit(1)).alias("n_engines")), tr.agg(F.count(F.lit(1)).alias("n_train")),
              va.agg(F.count(F.lit(1)).alias("n_validation")), overlap.agg(F.count(F.lit(1)).alias("n_overlap")),
              missing.agg(F.count(F.lit(1)).alias("n_missing"))]
    out = counts[0]
    for c in counts[1:]:
        out = out.crossJoin(c)
    return out
