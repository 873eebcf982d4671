"""The fleet's health, live: every engine's newest readings scored as a window whenever new ones arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import alerts, scoring
from fleetwear.schema import KEY
from fleetwear.session import work_path
from fleetwear.sources import alert_sink, calibrations, tables
from fleetwear.streaming.scoring import NewestModels
from fleetwear.streaming.sources import read_stream
from fleetwear.streaming.windows import update_buffers

WINDOW = [KEY, "first_cycle", "last_cycle", "n_readings"]
RESULTS = ["forecast", "failure_probability", "anomaly_score", "anomaly_level", "alert_level"]


def watch(readings: DataFrame, model_root: str, thresholds: DataFrame, root: str, n: int = 30):
    """Start the stream; returns the StreamingQuery.

    A window's id is a hash of its readings: a batch that runs again, or brings nothing new for an engine, gives the same
    windows, whose alerts are logged already.
    """
    models = NewestModels(readings.sparkSession, model_root)
    thresholds = thresholds.cache()

    def write(batch: DataFrame, batch_id: int):
        emitted = update_buffers(batch, root, batch_id, n)
        if emitted is None:
            return
        ms, place = models.get(), f"{root}/scores/batch={batch_id}"
        scored = scoring.score_windows(emitted, ms.rul, ms.failure, thresholds)
        emitted.select("request_id", *WINDOW[1:]).join(scored, "request_id").write.mode("overwrite").parquet(place)
        graded = emitted.sparkSession.read.parquet(place).filter(F.col("status") == "scored")
        alert_sink.append_alerts(alerts.actionable(graded), f"{root}/alerts")

    return readings.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write).trigger(availableNow=True).start()


def current_health(spark: SparkSession, root: str) -> DataFrame:
    """One row per engine: its newest window, whether it could be scored, and the results."""
    newest = F.max_by(F.struct(*WINDOW[1:], "status", *RESULTS), "batch").alias("newest")
    return spark.read.parquet(f"{root}/scores").groupBy(KEY).agg(newest).select(KEY, "newest.*")


def stream_fleet_health(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the folder's readings and return each engine's health."""
    from fleetwear.plans.training import model_root, trained_models
    trained_models(spark, data_dir)
    root = work_path(spark, data_dir, "streams", "fleet_health")
    thresholds = calibrations.current_thresholds(tables.load(spark, data_dir, "calibrations"))
    watch(read_stream(spark, data_dir, "engine_readings", files_per_batch), model_root(spark, data_dir), thresholds, root).awaitTermination()
    return current_health(spark, root)
