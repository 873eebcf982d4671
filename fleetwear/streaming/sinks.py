"""Exactly-once result tables for streaming queries, written from ``foreachBatch``.

A keyed result table keeps one snapshot per micro-batch (``v=<batch_id>``). Each batch merges its
updated rows into the newest earlier snapshot and writes its own; a replay of the same batch id after
a restart rewrites the same snapshot from the same inputs, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwear.sources.tables import path_exists


def _snapshots(spark: SparkSession, root: str) -> list[int]:
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for s in fs.listStatus(path):
        name = s.getPath().getName()
        if s.isDirectory() and name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def merge_snapshot(updates: DataFrame, root: str, batch_id: int, keys: list[str]) -> None:
    """Write snapshot ``batch_id``: the newest earlier snapshot with ``updates`` replacing rows of equal key."""
    spark = updates.sparkSession
    earlier = [v for v in _snapshots(spark, root) if v < batch_id]
    merged = updates
    if earlier:
        prev = spark.read.parquet(f"{root}/v={earlier[-1]}")
        merged = prev.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


def read_snapshot(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The newest complete snapshot; empty with ``schema`` before the first batch."""
    versions = _snapshots(spark, root)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no snapshot under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/v={versions[-1]}")
