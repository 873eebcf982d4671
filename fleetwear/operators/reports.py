"""Reports over logged scores: per-stage summaries, level counts and cross-tabs, alert totals, running rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.functions.columns import nan_to_null, utc_floor
from fleetwear.schema import STAGES


def score_summary(scores: DataFrame, stage: str = "stage") -> DataFrame:
    """Per stage: n and mean, min, max, sample std of forecast (clamped at 0), probability and anomaly score."""
    rows = scores.filter(F.col(stage).isNotNull()).select(
        stage, F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"), "failure_probability",
        nan_to_null("anomaly_score").alias("anomaly_score"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in ("forecast", "failure_probability", "anomaly_score"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"),
                 F.stddev_samp(c).alias(f"{c}_std")]
    return rows.groupBy(stage).agg(*aggs)


def level_counts(graded: DataFrame, stage: str = "stage") -> DataFrame:
    """Per (stage, kind, level) that occurs: its count; kind is anomaly_level or alert_level."""
    rows = graded.filter(F.col(stage).isNotNull()).select(stage, "anomaly_level", "alert_level")
    long = rows.unpivot([stage], ["anomaly_level", "alert_level"], "kind", "level")
    return long.groupBy(stage, "kind", "level").agg(F.count(F.lit(1)).alias("n"))


def level_crosstab(graded: DataFrame, stage: str = "stage", stages=STAGES) -> DataFrame:
    """Fixed stage rows against alert and anomaly level columns, zero-filled."""
    rows = graded.filter(F.col(stage).isin(*stages))
    counts = rows.groupBy(stage).agg(
        F.count_if(F.col("alert_level") == "CRITICAL").alias("n_critical"),
        F.count_if(F.col("alert_level") == "WARNING").alias("n_warning"),
        F.count_if(F.col("alert_level") == "NORMAL").alias("n_normal"),
        F.count_if(F.col("anomaly_level") == "high").alias("n_high"),
        F.count_if(F.col("anomaly_level") == "medium").alias("n_medium"),
        F.count_if(F.col("anomaly_level") == "low").alias("n_low"),
    )
    spark = graded.sparkSession
    frame = spark.createDataFrame([(s,) for s in stages], f"{stage} string")
    out = F.broadcast(frame).join(counts, stage, "left").fillna(0)
    cols = ["n_critical", "n_warning", "n_normal", "n_high", "n_medium", "n_low"]
    return out.select(stage, *[F.col(c).cast("bigint") for c in cols])


def alert_counts(graded: DataFrame) -> DataFrame:
    """Count per alert level, NORMAL included, plus a row with level null holding the total."""
    return graded.rollup("alert_level").agg(F.count(F.lit(1)).alias("n"))


def running_rates(graded: DataFrame, ts: str = "scored_at", bucket_seconds: int = 3600) -> DataFrame:
    """Per UTC hour with scores: scores so far, share graded high and share with rounded probability > 0.5."""
    hourly = graded.groupBy(utc_floor(ts, bucket_seconds).alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("anomaly_level") == "high").alias("_high"),
        F.count_if(F.round("failure_probability", 4) > 0.5).alias("_fail"),
    )
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    cum = hourly.select("hour", F.sum("_n").over(w).alias("n_scores"), F.sum("_high").over(w).alias("_h"),
                        F.sum("_fail").over(w).alias("_f"))
    return cum.select("hour", F.col("n_scores").cast("bigint"), (F.col("_h") / F.col("n_scores")).alias("anomaly_rate"),
                      (F.col("_f") / F.col("n_scores")).alias("failure_rate"))


def overall_rates(graded: DataFrame) -> DataFrame:
    """One row: number of scores, share graded high, share with rounded probability > 0.5."""
    return graded.agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.avg((F.col("anomaly_level") == "high").cast("double")).alias("anomaly_rate"),
        F.avg((F.round("failure_probability", 4) > 0.5).cast("double")).alias("failure_rate"),
    )
