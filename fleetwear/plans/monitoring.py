"""Jobs that look back at the service: were failures announced, were scores right, have the sensors drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import monitoring, quality
from fleetwear.plans import history
from fleetwear.schema import KEY, MODELLED_SENSORS, ORDER
from fleetwear.session import work_path
from fleetwear.sources import requests, tables


def valid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine, cycle and time of every valid reading, whenever it arrived."""
    good, _ = quality.split_quarantine(tables.load(spark, data_dir, "engine_readings"))
    return good.select(KEY, ORDER, "recorded_at")


def failure_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every engine failure, the alerts during its last 30 cycles and the lead of the first one."""
    return monitoring.failure_warnings(valid_times(spark, data_dir), tables.load(spark, data_dir, "alert_log"))


def live_score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accuracy of the scores that the service gave real engines; those of generated windows carry a stage."""
    live = tables.load(spark, data_dir, "score_log").filter("stage IS NULL").dropDuplicates(["request_id"])
    return monitoring.score_accuracy(live, valid_times(spark, data_dir))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each modelled sensor in accepted scoring requests against the training history."""
    accepted = tables.load(spark, data_dir, "score_requests").filter(F.size(quality.request_reasons()) == 0)
    counts = monitoring.value_counts(history.current(spark, data_dir), requests.flatten_requests(accepted), MODELLED_SENSORS)
    root = work_path(spark, data_dir, "tables")
    tables.write_table(counts, root, "sensor_value_counts")
    return monitoring.sensor_drift(tables.read_table(spark, root, "sensor_value_counts"))
