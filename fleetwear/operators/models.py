"""Boosted-tree models of remaining life and near-term failure, on MLlib pipelines.

Features enter the model as a vector only at the model boundary (VectorAssembler in manifest order),
so every step before it stays a plain DataFrame of named columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.schema import FAILURE_HORIZON, SEED, feature_manifest


@dataclass(frozen=True)
class BoostSettings:
    """Tree boosting settings: depth 8, rate 0.05 a tree, 20 rows per leaf and seed 42 are the models' standard ones. A round adds
    ``trees`` trees at once, each on a third of the features."""

    max_iter: int = 10
    max_depth: int = 8
    step_size: float = 0.05
    min_instances_per_node: int = 20
    feature_subset: str = "onethird"
    max_bins: int = 32
    seed: int = SEED
    positive_weight: float = 3.0
    trees: int = 8


def assembler(manifest: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(manifest), outputCol="features_vec")


def rul_training_rows(features: DataFrame, rul: str = "rul") -> DataFrame:
    return features.withColumn("label", F.col(rul).cast("double"))


def failure_training_rows(features: DataFrame, rul: str = "rul", horizon: int = FAILURE_HORIZON,
                          positive_weight: float = 3.0) -> DataFrame:
    label = (F.col(rul) <= horizon).cast("double")
    return features.withColumn("label", label).withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(positive_weight)).otherwise(F.lit(1.0)))


def _require(model, what: str):
    if model is None:
        raise RuntimeError(f"no trained {what} model")
    return model


def predict_rul(model: PipelineModel | None, features: DataFrame, out: str = "prediction") -> DataFrame:
    """Unclamped remaining-life prediction per feature row; an error without a trained model."""
    scored = _require(model, "remaining-life").transform(features)
    scored = scored.drop("features_vec") if "features_vec" in scored.columns else scored
    scored = scored.withColumn("prediction", F.col("prediction").cast("double"))
    return scored.withColumnRenamed("prediction", out) if out != "prediction" else scored


def predict_failure(model: PipelineModel | None, features: DataFrame, out: str = "probability") -> DataFrame:
    """Probability of class 1 per feature row; an error without a trained model."""
    scored = _require(model, "failure").transform(features)
    if "probability_vec" in scored.columns:
        scored = scored.withColumn(out, vector_to_array("probability_vec")[1])
    elif out != "probability":
        scored = scored.withColumnRenamed("probability", out)
    drop = [c for c in ("features_vec", "probability_vec", "raw_vec", "predicted_class") if c in scored.columns]
    return scored.drop(*drop).withColumn(out, F.col(out).cast("double"))


def feature_importance(model: PipelineModel | None, manifest: list[str] | None = None):
    """(feature, importance) pairs of a fitted pipeline: MLlib's normalised gain, in manifest order.

    An untrained model gives no pairs.
    """
    if model is None:
        return []
    manifest = manifest or list(model.stages[0].getInputCols())
    imp = model.stages[-1].featureImportances.toArray()
    return [(name, float(imp[i]) if i < len(imp) else 0.0) for i, name in enumerate(manifest)]
