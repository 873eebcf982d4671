"""Streaming readers of the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetwear.schema import TABLE_SCHEMAS
from fleetwear.sources.tables import is_file


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB: on disk, looked up by key, saved as changes."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a glob that matches only it."""
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` (a Parquet file or a folder of them) as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, f"{data_dir.rstrip('/')}/{name}.parquet"))
