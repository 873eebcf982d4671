"""Remaining-life and failure labels joined from per-unit aggregates (no per-unit window needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.operators.features import cycle_norm_expr, failure_expr, rul_expr
from fleetwear.schema import FAILURE_HORIZON, KEY, ORDER, RUL_CAP


def with_last_cycle(df: DataFrame, key: str = KEY, order: str = ORDER, name: str = "last_order") -> DataFrame:
    """Attach the unit's largest cycle. The aggregate is partial before its shuffle and the join is
    planned by AQE (broadcast when the per-unit table is small at run time, sort-merge otherwise)."""
    last = df.groupBy(key).agg(F.max(order).alias(name))
    return df.join(last, key, "inner")


def rul_label(readings: DataFrame, cap: int | None = RUL_CAP, key: str = KEY, order: str = ORDER) -> DataFrame:
    """Each reading with rul = least(last cycle - cycle, cap)."""
    df = with_last_cycle(readings, key, order)
    return df.withColumn("rul", rul_expr("last_order", order, cap)).drop("last_order")


def failure_label(labelled: DataFrame, horizon: int = FAILURE_HORIZON, rul: str = "rul") -> DataFrame:
    return labelled.withColumn("failure", failure_expr(rul, horizon))


def cycle_norm(readings: DataFrame, key: str | None = KEY, order: str = ORDER) -> DataFrame:
    """cycle / largest cycle of the unit, or of all rows when there is no unit column."""
    if key is None:
        last = readings.agg(F.max(order).alias("last_order"))
        df = readings.crossJoin(F.broadcast(last))
    else:
        df = with_last_cycle(readings, key, order)
    return df.withColumn("cycle_norm", cycle_norm_expr(order, "last_order")).drop("last_order")
