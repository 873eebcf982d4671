"""Reading the input tables with explicit schemas, and writing or reading named tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from fleetwear.schema import TABLE_SCHEMAS

_TABLE_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``, read with its declared schema (no inference)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def check_table_name(name: str) -> str:
    """Accept a letter or underscore followed by letters, digits or underscores; raise otherwise."""
    if not isinstance(name, str) or not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"invalid table name: {name!r}")
    return name


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{check_table_name(name)}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` under ``root`` as Parquet, replacing any earlier version.

    The name is checked before anything is written.
    """
    path = table_path(root, name)
    writer = df.write.mode("overwrite").option("compression", "zstd")  # a quarter less than snappy for feature rows
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when a table of that name was written under ``root``; reads no rows."""
    return path_exists(spark, table_path(root, name) + "/_SUCCESS")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of table ``name`` under ``root``; a missing table is an error, unlike an empty one."""
    if not table_exists(spark, root, name):
        raise FileNotFoundError(f"no table named {name!r} under {root}")
    return spark.read.parquet(table_path(root, name))
