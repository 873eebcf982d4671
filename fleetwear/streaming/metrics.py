"""Live metrics from the request log, the score log and the alert log, read as streams.

No row is dropped as late: window aggregates keep their state (one row per window and label set) and
emit updated rows, merged into a result table per micro-batch. Repeated score rows are removed with
streaming de-duplication on request_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.columns import alert_level, anomaly_level, iso_instant, utc_floor
from fleetwear.operators.service import normalise_requests
from fleetwear.session import work_path
from fleetwear.sources import calibrations, tables
from fleetwear.streaming import sinks
from fleetwear.streaming.sources import read_stream


def run_to_snapshot(agg: DataFrame, root: str, checkpoint: str, keys: list[str], available_now: bool = True,
                    processing_time: str | None = None):
    """Start ``agg`` in update mode, merging each batch into the result table at ``root``."""
    def write(batch: DataFrame, batch_id: int):
        sinks.merge_snapshot(batch, root, batch_id, keys)

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()


def request_metrics_stream(log: DataFrame, seconds: int = 60) -> DataFrame:
    rows = normalise_requests(log).withColumn("window_start", utc_floor("ts", seconds))
    ok = (F.col("status") == "200") & F.col("latency").isNotNull() & (F.col("latency") >= 0)
    return rows.groupBy("window_start", "method", "endpoint", "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(ok, F.col("latency"))).alias("latency_sum"),
        F.count(F.when(ok, F.lit(1))).alias("latency_n"))


def graded_score_stream(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    th = calibrations.current_thresholds(tables.load(spark, data_dir, "calibrations"))
    s = scores.dropDuplicates(["request_id"]).crossJoin(F.broadcast(th.select("warning", "critical")))
    s = s.withColumn("anomaly_level", anomaly_level("anomaly_score", "warning", "critical"))
    return s.withColumn("alert_level", alert_level(F.greatest(F.col("forecast"), F.lit(0.0)),
                                                   F.col("failure_probability"), F.col("anomaly_level")))


def _paths(spark, data_dir, name):
    return work_path(spark, data_dir, "streams", name, "result"), work_path(spark, data_dir, "streams", name, "checkpoint")


def stream_request_metrics(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    root, cp = _paths(spark, data_dir, "request_metrics")
    q = run_to_snapshot(request_metrics_stream(read_stream(spark, data_dir, "request_log", files_per_batch)), root, cp,
                        ["window_start", "method", "endpoint", "status"])
    q.awaitTermination()
    r = sinks.read_snapshot(spark, root)
    return r.select("window_start", "method", "endpoint", "status", "n", (F.col("n") / 60.0).alias("rate"),
                    F.try_divide(F.col("latency_sum"), F.nullif(F.col("latency_n"), F.lit(0)).cast("double"))
                    .alias("mean_latency"))


def stream_alert_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    root, cp = _paths(spark, data_dir, "alert_counts")
    g = graded_score_stream(spark, data_dir, read_stream(spark, data_dir, "score_log", files_per_batch))
    agg = g.groupBy("alert_level").agg(F.count(F.lit(1)).alias("n"))
    run_to_snapshot(agg, root, cp, ["alert_level"]).awaitTermination()
    levels = sinks.read_snapshot(spark, root)
    total = levels.agg(F.lit(None).cast("string").alias("alert_level"), F.sum("n").alias("n"))
    return levels.select("alert_level", "n").unionByName(total.filter(F.col("n").isNotNull()))


def stream_running_rates(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    root, cp = _paths(spark, data_dir, "running_rates")
    g = graded_score_stream(spark, data_dir, read_stream(spark, data_dir, "score_log", files_per_batch))
    agg = g.groupBy(F.lit(0).alias("k")).agg(
        F.count(F.lit(1)).alias("n_scores"), F.count(F.when(F.col("anomaly_level") == "high", F.lit(1))).alias("n_high"),
        F.count(F.when(F.round("failure_probability", 4) > 0.5, F.lit(1))).alias("n_fail"))
    run_to_snapshot(agg, root, cp, ["k"]).awaitTermination()
    r = sinks.read_snapshot(spark, root)
    return r.select("n_scores", (F.col("n_high") / F.col("n_scores")).alias("anomaly_rate"),
                    (F.col("n_fail") / F.col("n_scores")).alias("failure_rate"))


def stream_alerts_per_window(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                             seconds: int = 300) -> DataFrame:
    root, cp = _paths(spark, data_dir, "alerts_per_window")
    log = read_stream(spark, data_dir, "alert_log", files_per_batch)
    agg = log.withColumn("window_start", utc_floor(iso_instant("timestamp"), seconds)) \
        .groupBy("window_start", "alert_level").agg(F.count(F.lit(1)).alias("n"))
    run_to_snapshot(agg, root, cp, ["window_start", "alert_level"]).awaitTermination()
    return sinks.read_snapshot(spark, root).select("window_start", "alert_level", "n")
