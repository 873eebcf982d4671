"""Merging newly received readings into the labelled reading table.

Each batch is written once, as a part of its own, so its cost depends on the batch and not on the table. Reading the
table merges the parts by the rule of a full load (latest arrival wins, ties to the smallest measurements) and labels
remaining life from each engine's last cycle; applying batches in any split therefore equals loading everything at once.
``compact`` merges the parts into one from time to time, to keep reads cheap.

A part counts only once the log names it. A job that stops earlier leaves a part that nobody reads, and its batch is
written anew; no step changes or deletes what is stored. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import labels, quality
from fleetwear.schema import ENGINE_READINGS, KEY, MEASUREMENTS, ORDER, RUL_CAP
from fleetwear.sources.tables import path_exists

STORED = [KEY, ORDER, "received_at"] + MEASUREMENTS
TABLE_COLUMNS = STORED + ["rul"]
LOG = "batch_id bigint, part string, live boolean"


def _log(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/log"
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


def _live_parts(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root).groupBy("part").agg(F.every("live").alias("live")).filter("live").select("part")


def _merged(spark: SparkSession, root: str) -> DataFrame:
    """The current reading of each engine and cycle over all live parts."""
    schema = spark.createDataFrame([], ENGINE_READINGS).select(*STORED).schema.add("part", "string")
    parts = spark.read.schema(schema).parquet(f"{root}/parts")
    return quality.latest_per_reading(parts.join(_live_parts(spark, root), "part", "left_semi"))


def upsert_batch(batch: DataFrame, root: str, batch_id: int) -> bool:
    """Apply one batch of raw readings to the table under ``root``; False when it was applied before."""
    spark = batch.sparkSession
    if not _log(spark, root).filter(F.col("batch_id") == batch_id).isEmpty():
        return False
    good, bad = quality.split_quarantine(batch)
    part = uuid.uuid4().hex
    bad.write.parquet(f"{root}/quarantine/part={part}")
    quality.latest_per_reading(good).select(*STORED).write.parquet(f"{root}/parts/part={part}")
    spark.createDataFrame([(batch_id, part, True)], LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return True


def compact(spark: SparkSession, root: str) -> None:
    """Merge all parts into a new one that takes their place; the log switches over in a single file."""
    part = uuid.uuid4().hex
    _merged(spark, root).select(*STORED).write.parquet(f"{root}/parts/part={part}")
    old = _live_parts(spark, root).select(F.lit(None).cast("bigint").alias("batch_id"), "part", F.lit(False).alias("live"))
    old.union(spark.createDataFrame([(None, part, True)], LOG)).coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_upserted(spark: SparkSession, root: str, cap: int = RUL_CAP) -> DataFrame:
    """The labelled table: one row per engine and cycle, with rul = least(last cycle - cycle, cap)."""
    labelled = labels.rul_label(_merged(spark, root), cap=cap)
    return labelled.withColumn("rul", F.col("rul").cast("bigint")).select(*TABLE_COLUMNS)


def arrival_batches(raw: DataFrame, n_batches: int, arrival: str = "received_at") -> list[DataFrame]:
    """Consecutive ranges of arrival time with roughly equal row counts (bounds from a quantile sketch)."""
    probs = [i / n_batches for i in range(1, n_batches)]
    micros = raw.select(F.unix_micros(arrival).cast("double").alias("t"))
    bounds = micros.approxQuantile("t", probs, 0.001) if probs else []
    t = F.unix_micros(arrival).cast("double")
    out, lo = [], None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > lo)
        if hi is not None:
            cond = cond & (t <= hi)
        out.append(raw.filter(cond))
        lo = hi
    return out
