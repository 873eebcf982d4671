"""Remaining-life labels and the 155 window features per unit.

Features follow the manifest order of :func:`fleetwear.schema.feature_manifest`. Frames count rows,
not cycle numbers: gaps in ``cycle`` do not shift them. The training path uses the exact blocked
windows of :mod:`fleetwear.operators.sequence`, so a very long unit is spread over many tasks; the
scoring path windows each request on its own, since a request holds at most 50 readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.operators import sequence
from fleetwear.schema import (FAILURE_HORIZON, KEY, LAGS, MODELLED_SENSORS, ORDER, ROLLING_WINDOWS, RUL_CAP,
                              SLOPE_WINDOW, WARMUP_ROWS, feature_manifest)


def rul_expr(last_cycle, cycle=ORDER, cap: int | None = RUL_CAP) -> Column:
    """Cycles left until the unit's last cycle, capped."""
    left = F.col(last_cycle) - F.col(cycle)
    return F.least(left, F.lit(cap)) if cap is not None else left


def failure_expr(rul="rul", horizon: int = FAILURE_HORIZON) -> Column:
    """1 when remaining life is at or below the horizon."""
    return (F.col(rul) <= horizon).cast("int")


def cycle_norm_expr(cycle=ORDER, last_cycle="last_order") -> Column:
    """cycle / the unit's largest cycle; a largest cycle of 0 counts as 1."""
    return F.col(cycle) / F.coalesce(F.nullif(F.col(last_cycle), F.lit(0)), F.lit(1))


def lag_columns(w: Window, sensors=MODELLED_SENSORS, lags=LAGS) -> list[Column]:
    return [F.lag(s, k).over(w).alias(f"{s}_lag_{k}") for s in sensors for k in lags]


def rolling_columns(w: Window, sensors=MODELLED_SENSORS, windows=ROLLING_WINDOWS) -> list[Column]:
    out = []
    for s in sensors:
        for n in windows:
            frame = w.rowsBetween(-(n - 1), 0)
            out.append(F.avg(s).over(frame).alias(f"{s}_rmean_{n}"))
            out.append(F.coalesce(F.stddev_samp(s).over(frame), F.lit(0.0)).alias(f"{s}_rstd_{n}"))
    return out


def delta_columns(w: Window, sensors=MODELLED_SENSORS) -> list[Column]:
    return [F.coalesce(F.col(s) - F.lag(s, 1).over(w), F.lit(0.0)).alias(f"{s}_delta") for s in sensors]


def trend_columns(w: Window, x="pos", sensors=MODELLED_SENSORS, window: int = SLOPE_WINDOW) -> list[Column]:
    """Least-squares slope of each sensor against row position over the trailing frame; 0 without spread."""
    frame = w.rowsBetween(-(window - 1), 0)
    xs = F.col(x).cast("double")
    return [F.coalesce(F.regr_slope(F.col(s), xs).over(frame), F.lit(0.0)).alias(f"{s}_trend") for s in sensors]


def window_columns(w: Window, x="pos", sensors=MODELLED_SENSORS, kinds=("lag", "rolling", "delta", "trend")) -> list[Column]:
    cols: list[Column] = []
    if "lag" in kinds:
        cols += lag_columns(w, sensors)
    if "rolling" in kinds:
        cols += rolling_columns(w, sensors)
    if "delta" in kinds:
        cols += delta_columns(w, sensors)
    if "trend" in kinds:
        cols += trend_columns(w, x, sensors)
    return cols


def unit_windows(readings: DataFrame, kinds=("lag", "rolling", "delta", "trend"), sensors=MODELLED_SENSORS,
                 key: str = KEY, order: str = ORDER, halo: int = WARMUP_ROWS,
                 block_size: int = sequence.DEFAULT_BLOCK, keep: list[str] | None = None) -> DataFrame:
    """Readings with position, unit size, last cycle and the requested window features.

    ``readings`` must hold one row per (key, order), as :func:`current_readings` gives.
    """
    keep = list(readings.columns) if keep is None else keep
    located = sequence.blocked(readings, [key], [order], halo=halo, block_size=block_size)
    w = sequence.trailing_window([key])
    cols = window_columns(w, "pos", sensors, kinds) if kinds else []
    framed = located.select(*keep, "pos", "n_rows", "last_order", "_tb", "_ctx", *cols)
    return sequence.finish(framed)


def build_features(readings: DataFrame, cap: int | None = RUL_CAP, sensors=MODELLED_SENSORS,
                   block_size: int = sequence.DEFAULT_BLOCK, with_cycle_norm: bool = True,
                   drop_warmup_rows: bool = True) -> DataFrame:
    """Label and feature table of current readings: inputs, ``pos``, ``rul`` and every manifest feature.

    Warm-up rows (the first 10 of each unit) are dropped unless asked otherwise.
    """
    framed = unit_windows(readings, sensors=sensors, block_size=block_size)
    extra = [rul_expr("last_order", ORDER, cap).alias("rul")]
    if with_cycle_norm:
        extra.append(cycle_norm_expr(ORDER, "last_order").alias("cycle_norm"))
    out = framed.select(*framed.columns, *extra)
    if drop_warmup_rows:
        out = drop_warmup(out, lag_names(sensors))
    return out


def lag_names(sensors=MODELLED_SENSORS, lags=LAGS) -> list[str]:
    return [f"{s}_lag_{k}" for s in sensors for k in lags]


def drop_warmup(df: DataFrame, features: list[str]) -> DataFrame:
    """Drop rows with any missing feature: with clean readings, each unit's first 10 rows."""
    return df.dropna(subset=features)


def window_features(readings: DataFrame, key: str = "request_id", x: str = "pos", sensors=MODELLED_SENSORS,
                    with_cycle_norm: bool = True, drop_warmup_rows: bool = True) -> DataFrame:
    """The same features for bounded windows (scoring requests), each request seeing only its own rows.

    ``cycle_norm`` divides by the window's own largest cycle, as the scoring service does.
    """
    w = Window.partitionBy(key).orderBy(x)
    cols = window_columns(w, x, sensors)
    out = readings.select(*readings.columns, *cols)
    if with_cycle_norm:
        out = out.withColumn("cycle_norm", F.col(ORDER) / F.coalesce(
            F.nullif(F.max(ORDER).over(Window.partitionBy(key)), F.lit(0)), F.lit(1)))
    if drop_warmup_rows:
        out = drop_warmup(out, lag_names(sensors))
    return out


def assemble_features(features: DataFrame, manifest: list[str] | None = None, label: str = "rul",
                      keys=(KEY, ORDER)) -> DataFrame:
    """Model inputs in manifest order as one array per row, with the label as a double."""
    manifest = manifest or feature_manifest()
    return features.select(*keys, F.array(*[F.col(c).cast("double") for c in manifest]).alias("features"),
                           F.col(label).cast("double").alias("label"))


def latest_readings(readings: DataFrame, n: int = 30, key: str = KEY, order: str = ORDER,
                    block_size: int = sequence.DEFAULT_BLOCK) -> DataFrame:
    """Each unit's ``n`` most recent readings; recency 1 is the newest."""
    located = sequence.positions(readings, [key], [order], block_size=block_size)
    recency = (F.col("n_rows") - F.col("pos") + 1)
    return (located.withColumn("recency", recency).filter(F.col("recency") <= n)
            .select(key, order, "recency", *[c for c in readings.columns if c not in (key, order)]))
