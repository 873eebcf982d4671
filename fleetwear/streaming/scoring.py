"""Scoring requests as they arrive: each micro-batch is scored with the newest saved models.

Streaming state remembers the ids of all requests by key, so a request that is delivered again never reaches a later batch, and
a batch costs the same however many came before it. A batch's scores and alerts go to folders of its own, replaced if the batch
runs again after a restart: one score and one alert at most for each request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import alerts, scoring
from fleetwear.session import work_path
from fleetwear.sources import alert_sink, calibrations, model_store, tables
from fleetwear.streaming.sources import keyed_state, read_stream


class NewestModels:
    """Loads the newest complete model version, again only when a newer one appears."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.current = spark, root, None

    def get(self) -> model_store.ModelSet:
        latest = model_store.latest_version(self.spark, self.root)
        if self.current is None or latest != self.current.version:
            self.current = model_store.load_models(self.spark, self.root)
        return self.current


def score_stream(requests: DataFrame, model_root: str, thresholds: DataFrame, out: str, alert_log: str,
                 checkpoint: str, available_now: bool = True, processing_time: str = "30 seconds"):
    """Start the scoring stream; returns the StreamingQuery."""
    spark = requests.sparkSession
    models = NewestModels(spark, model_root)
    thresholds = thresholds.cache()

    def write(batch: DataFrame, batch_id: int):
        ms = models.get()
        place = f"{out}/batch={batch_id}"
        scoring.score_windows(batch, ms.rul, ms.failure, thresholds).write.mode("overwrite").parquet(place)
        scored = spark.read.parquet(place).filter(F.col("status") == "scored")
        alert_sink.write_batch(alerts.actionable(scored), alert_log, batch_id)

    with keyed_state(spark):
        w = requests.dropDuplicates(["request_id"]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
        return w.start()


def stream_score_requests(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the scoring stream over the folder's score requests and return the scored results."""
    from fleetwear.plans.training import model_root, trained_models
    trained_models(spark, data_dir)
    base = work_path(spark, data_dir, "streams", "score_requests")
    th = calibrations.current_thresholds(tables.load(spark, data_dir, "calibrations"))
    q = score_stream(read_stream(spark, data_dir, "score_requests", files_per_batch), model_root(spark, data_dir), th,
                     f"{base}/scores", f"{base}/alerts", f"{base}/checkpoint")
    q.awaitTermination()
    cols = [c for c in scoring.SCORE_COLUMNS if c != "recommended_action"]
    return spark.read.parquet(f"{base}/scores").select(*cols)


def stream_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts appended by the scoring stream of this folder."""
    return alert_sink.read_alerts(spark, work_path(spark, data_dir, "streams", "score_requests", "alerts"))
