"""Batches that bring nothing new, models trained one at a time, and paths that outlive a session."""

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from fleetwear.operators import sequence, upsert
from fleetwear.session import work_path
from fleetwear.streaming import windows
from helpers import readings_frame


def _model(value):
    return PipelineModel([SQLTransformer(statement=f"SELECT *, {value} AS prediction FROM __THIS__")])


def test_work_paths_stay_below_the_configured_folder(spark):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_path(spark, "/data/x", "models").startswith(f"{root}/fleetwear/")


def test_a_batch_without_valid_readings_is_applied_once(spark, scratch):
    good, bad = readings_frame(spark, [(1, 1, {}), (1, 2, {})]), readings_frame(spark, [(0, 1, {}), (1, -1, {})])
    assert upsert.upsert_batch(bad, f"{scratch}/a", 0)
    assert upsert.upsert_batch(good, f"{scratch}/a", 1) and upsert.upsert_batch(bad, f"{scratch}/a", 2)
    assert not upsert.upsert_batch(bad, f"{scratch}/a", 2)
    assert upsert.read_upserted(spark, f"{scratch}/a").count() == 2
    for number, batch in enumerate((bad, good, bad, good.limit(0))):
        windows.update_buffers(batch, f"{scratch}/b", number)
    assert spark.read.parquet(f"{scratch}/b/buffers").count() == 2


def test_positions_over_all_units_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(120_000).select((F.col("id") % 40_000 + 1).alias("engine_id"), F.floor(F.col("id") / 40_000).alias("cycle"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        located = sequence.positions(rows, [], ["engine_id", "cycle"])
        wrong = located.filter(F.col("pos") != (F.col("engine_id") - 1) * 3 + F.col("cycle") + 1).count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert wrong == 0 and located.count() == 120_000

