"""Residual scores, anomaly thresholds and the volatility of a scoring window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.operators import sequence
from fleetwear.operators.ranking import exact_quantiles
from fleetwear.schema import KEY, ORDER, RESIDUAL_WINDOW


def residual_scores(df: DataFrame, actual: str = "actual", predicted: str = "prediction", window: int = RESIDUAL_WINDOW,
                    per_unit: bool = False, key: str = KEY, order: str = ORDER,
                    block_size: int = sequence.DEFAULT_BLOCK) -> DataFrame:
    """score = |r| / sample std of r over the current and up to ``window - 1`` preceding rows.

    By default rows are laid end to end in (key, order) order, so the window runs across units, as
    the thresholds were calibrated; ``per_unit`` restarts it for each unit. A missing or zero std
    counts as 1. The global order is computed with blocked positions, not a window without partition.
    """
    base = df.withColumn("residual", (F.col(actual) - F.col(predicted)).cast("double"))
    part, orders = ([key], [order]) if per_unit else ([], [key, order])
    located = sequence.blocked(base, part, orders, halo=window - 1, block_size=block_size)
    w = sequence.trailing_window(part).rowsBetween(-(window - 1), 0)
    s = F.stddev_samp("residual").over(w)
    scored = located.withColumn("score", F.abs("residual") / F.coalesce(F.nullif(s, F.lit(0.0)), F.lit(1.0)))
    return sequence.finish(scored).drop("pos", "n_rows", "last_order")


def anomaly_thresholds(scores: DataFrame, score: str = "score", warning_q: float = 0.90,
                       critical_q: float = 0.98) -> DataFrame:
    """warning and critical as exact interpolated percentiles, with the mean and population std."""
    qs = exact_quantiles(scores, score, [warning_q, critical_q], ["warning", "critical"])
    moments = scores.agg(F.avg(score).alias("mean"), F.stddev_pop(score).alias("std"))
    return qs.crossJoin(moments).select("warning", "critical", "mean", "std")


def approx_thresholds(scores: DataFrame, score: str = "score", warning_q: float = 0.90, critical_q: float = 0.98,
                      accuracy: int = 10000) -> DataFrame:
    """The same record with quantiles from a mergeable sketch (rank error about 1 / accuracy)."""
    return scores.agg(
        F.percentile_approx(score, [warning_q, critical_q], accuracy).alias("_q"),
        F.avg(score).alias("mean"), F.stddev_pop(score).alias("std"),
    ).select(F.col("_q")[0].alias("warning"), F.col("_q")[1].alias("critical"), "mean", "std")


def detrended_spread(y, x):
    """Population std of the residuals of y around its least-squares line on x, as an aggregate."""
    var_y = F.var_pop(y)
    var_x = F.var_pop(x)
    cov = F.covar_pop(y, x)
    explained = F.coalesce(F.try_divide(cov * cov, F.nullif(var_x, F.lit(0.0))), F.lit(0.0))
    return F.sqrt(F.greatest(F.lit(0.0), var_y - explained))


def volatility(spread, n_points, baseline_std):
    """Spread relative to the baseline std (1 when missing or 0); fewer than 2 points give 0."""
    base = F.coalesce(F.nullif(F.col(baseline_std), F.lit(0.0)), F.lit(1.0))
    return F.when(F.col(n_points) < 2, F.lit(0.0)).otherwise(F.col(spread) / base)


def window_volatility(points: DataFrame, thresholds: DataFrame, key: str = "request_id", y: str = "prediction",
                      x: str = "pos", keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """One row per window: n_points and volatility of its predictions against position."""
    agg = points.groupBy(key).agg(*[F.first(c).alias(c) for c in keep],
                                  F.count(y).alias("n_points"),
                                  detrended_spread(F.col(y), F.col(x).cast("double")).alias("_spread"))
    j = agg.crossJoin(F.broadcast(thresholds.select(F.col("std").alias("_base"))))
    return j.select(key, *keep, "n_points", volatility("_spread", "n_points", "_base").alias("volatility"))
