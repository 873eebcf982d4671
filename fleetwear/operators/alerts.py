"""Grading logged or fresh scores: thresholds in force, anomaly level, alert level and action, response format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.functions.columns import alert_level, anomaly_level, iso_instant, nan_to_null, recommended_action
from fleetwear.schema import KEY


def distinct_scores(score_log: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; repeated log rows are identical."""
    return score_log.dropDuplicates([key])


def attach_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every score with warning, critical and std of the one-row thresholds record (broadcast)."""
    t = thresholds.select("warning", "critical", "std")
    return scores.crossJoin(F.broadcast(t))


def grade(scores: DataFrame, thresholds: DataFrame, forecast: str = "forecast",
          probability: str = "failure_probability", score: str = "anomaly_score") -> DataFrame:
    """Adds anomaly_level, alert_level and recommended_action; the forecast is clamped at 0 for the rules."""
    j = attach_thresholds(scores, thresholds)
    f = F.greatest(F.col(forecast), F.lit(0.0))
    j = j.withColumn("anomaly_level", anomaly_level(score, "warning", "critical"))
    j = j.withColumn("alert_level", alert_level(f, F.col(probability), F.col("anomaly_level")))
    return j.withColumn("recommended_action", recommended_action("alert_level"))


def actionable(graded: DataFrame) -> DataFrame:
    """Scores whose alert level calls for action."""
    return graded.filter(F.col("alert_level") != "NORMAL")


def format_scores(scores: DataFrame) -> DataFrame:
    """Forecast clamped at 0 and rounded to 2 decimals; anomaly score and probability to 4; NaN becomes null."""
    return scores.select(
        "request_id", KEY,
        F.round(F.greatest(nan_to_null("forecast"), F.lit(0.0)), 2).alias("forecast"),
        F.round(nan_to_null("anomaly_score"), 4).alias("anomaly_score"),
        F.round(nan_to_null("failure_probability"), 4).alias("failure_probability"),
    )


def recent_alerts(alert_log: DataFrame, limit: int = 100) -> DataFrame:
    """The newest alerts first, by the instant of their timestamp text, then alert id; rank 1 is the newest."""
    ordered = alert_log.withColumn("_t", iso_instant("timestamp"))
    top = ordered.orderBy(F.col("_t").desc_nulls_last(), F.col("alert_id").desc()).limit(limit)
    w = Window.orderBy(F.col("_t").desc_nulls_last(), F.col("alert_id").desc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), *alert_log.columns)
