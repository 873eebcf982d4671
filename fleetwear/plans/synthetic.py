"""Jobs that generate readings from window specs and stage profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwear.operators import synth
from fleetwear.sources import tables


def synth_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.synth_readings(tables.load(spark, data_dir, "window_specs"), tables.load(spark, data_dir, "stage_profiles"))


def rejected_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.rejected_specs(tables.load(spark, data_dir, "window_specs"))
