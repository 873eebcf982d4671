"""Anomaly thresholds: choosing the calibration in force, defaults, and one-row save and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwear.schema import DEFAULT_CRITICAL, DEFAULT_WARNING

THRESHOLDS = T.StructType([T.StructField(n, T.DoubleType()) for n in ("warning", "critical", "mean", "std")])
RECORD = T.StructType([T.StructField("calibration_id", T.LongType())] + list(THRESHOLDS.fields))


def current_thresholds(calibrations: DataFrame) -> DataFrame:
    """One row: the latest saved calibration (ties: larger id) whose body is a JSON object.

    A missing warning or critical falls back to 2.0 or 3.0; a missing std stays null. With no valid
    body, calibration_id is null and the defaults apply.
    """
    valid = calibrations.filter(F.json_object_keys("body").isNotNull())
    parsed = valid.select("calibration_id", "saved_at", F.from_json("body", THRESHOLDS).alias("t"))
    best = parsed.agg(F.max_by(F.struct("calibration_id", "t"), F.struct("saved_at", "calibration_id")).alias("b"))
    return best.select(
        F.col("b.calibration_id").alias("calibration_id"),
        F.coalesce(F.col("b.t.warning"), F.lit(DEFAULT_WARNING)).alias("warning"),
        F.coalesce(F.col("b.t.critical"), F.lit(DEFAULT_CRITICAL)).alias("critical"),
        F.col("b.t.mean").alias("mean"),
        F.col("b.t.std").alias("std"),
    )


def save_thresholds(thresholds: DataFrame, path: str) -> str:
    """Write the one-row record as JSON to a path of its own. Replacing a record in place leaves none for a moment; the model store
    keeps each model's record in its version."""
    thresholds.coalesce(1).write.mode("overwrite").json(path)
    return path


def load_thresholds(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved record; a folder without one gives the defaults (warning 2.0, critical 3.0, no std)."""
    from fleetwear.sources.tables import path_exists
    if not path_exists(spark, path + "/_SUCCESS"):
        return spark.createDataFrame([(None, DEFAULT_WARNING, DEFAULT_CRITICAL, None, None)], RECORD)
    rec = spark.read.schema(RECORD).json(path)
    return rec.select("calibration_id", F.coalesce("warning", F.lit(DEFAULT_WARNING)).alias("warning"),
                      F.coalesce("critical", F.lit(DEFAULT_CRITICAL)).alias("critical"), "mean", "std")
