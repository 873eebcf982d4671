"""Intermediate tables in the shared folder, and the reader of the documents table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.session import shared_dir

#: Stands for a null id inside Python tasks, where a whole-number column with nulls would turn into floats.
NULL_ID = -(1 << 63)

SLICE = 1000  # rows whose texts a Python task holds at once


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new path below the session's shared folder that no other run uses."""
    return f"{shared_dir(spark)}/llm/{uuid.uuid4().hex}/{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared table and read it back.

    Cuts the lineage: a lost executor costs a re-read of the table, not a rerun of what led to it.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_for_python(name: str = "doc_id") -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NULL_ID)).alias(name)


def id_from_python(name: str = "doc_id") -> Column:
    return F.nullif(F.col(name), F.lit(NULL_ID)).alias(name)


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time: a whole Arrow batch of texts as Python objects takes over 100 MB in each worker."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)
