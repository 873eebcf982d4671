"""Jobs over logged scores and calibrations: thresholds, grading, alerts and per-stage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import alerts, reports
from fleetwear.schema import KEY
from fleetwear.session import work_path
from fleetwear.sources import alert_sink, calibrations, tables


def thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrations.current_thresholds(tables.load(spark, data_dir, "calibrations"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.distinct_scores(tables.load(spark, data_dir, "score_log"))


def graded(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.grade(scores(spark, data_dir), thresholds(spark, data_dir))


def thresholds_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the thresholds in force, save them as a one-row record and load that record back."""
    path = work_path(spark, data_dir, "thresholds", "from_calibrations")
    calibrations.save_thresholds(thresholds(spark, data_dir), path)
    return calibrations.load_thresholds(spark, path)


def attach_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    j = alerts.attach_thresholds(scores(spark, data_dir), thresholds(spark, data_dir))
    return j.select("request_id", KEY, "anomaly_score", "warning", "critical", "std")


def anomaly_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded(spark, data_dir).select("request_id", KEY, "anomaly_score", "anomaly_level")


def alert_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return graded(spark, data_dir).select("request_id", KEY, "anomaly_level", "alert_level", "recommended_action")


def actionable_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.actionable(graded(spark, data_dir)).select("request_id", KEY, "scored_at", "alert_level")


def format_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.format_scores(scores(spark, data_dir))


def append_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the actionable logged scores to the alert log and return the whole log."""
    path = work_path(spark, data_dir, "alert_log")
    alert_sink.append_alerts(alerts.actionable(graded(spark, data_dir)), path)
    return alert_sink.read_alerts(spark, path)


def recent_alerts(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return alerts.recent_alerts(tables.load(spark, data_dir, "alert_log"), limit)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_summary(scores(spark, data_dir))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_counts(graded(spark, data_dir))


def level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_crosstab(graded(spark, data_dir))


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_counts(graded(spark, data_dir))


def running_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_rates(graded(spark, data_dir))
