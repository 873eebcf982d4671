"""Jobs over recorded model runs: leaderboards and run comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwear.operators import runs
from fleetwear.sources import tables


def leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return runs.leaderboard(tables.load(spark, data_dir, "model_runs"), k)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's first run (baseline) against its last run (challenger), metric by metric."""
    log = tables.load(spark, data_dir, "model_runs")
    return runs.compare_runs(log, runs.first_and_last_runs(log))
