"""Boosting that goes on round by round from the predictions so far, and stops by its validation error.

Each round fits a small forest to what the rounds before it left unexplained. A forest's trees grow side by side in the same
few jobs, so a round of several trees takes little longer than one of a single tree and gains more. Rows are held as a byte per
feature, an eighth of the table they come from, next to the sum of the rounds before, which are never fitted again. The result
is an ordinary boosted-tree model of MLlib.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import models, trees
from fleetwear.schema import FAILURE_HORIZON, feature_manifest
from fleetwear.session import free_shuffles, shared_dir

CUT = 10  # rounds after which predictions are summed up from the features again, so that no row depends on more steps than that
LEAST = 1e-4  # distance of probabilities from 0 and 1 in the steps of the classifier
GRAIN = {"forecast": 2.0**16, "failure": 2.0**22}  # gaps and weights are multiples of its inverse, so that their sums are exact


@dataclass
class Boosted:
    """A model cut back to its best round, and the validation metric after each round that was run."""

    model: PipelineModel
    best_round: int
    metrics: list[float] = field(default_factory=list)

    @property
    def best_metric(self) -> float:
        return self.metrics[self.best_round - 1]


def _gaps(task: str) -> Callable[[trees.Block], tuple[np.ndarray, np.ndarray]]:
    """Weighted gaps, which a round is fitted to, and their weights: the residual of the life that remains, or the Newton step of
    the log loss."""
    grain = GRAIN[task]

    def gaps(block: trees.Block) -> tuple[np.ndarray, np.ndarray]:
        if task == "forecast":
            pulled, pull = block.weight * (block.label - block.total), block.weight
        else:
            p = np.clip(1 / (1 + np.exp(-2 * block.total)), LEAST, 1 - LEAST)
            pulled, pull = 2 * block.weight * (block.label - p), 4 * block.weight * p * (1 - p)
        return np.rint(pulled * grain) / grain, np.rint(pull * grain) / grain

    return gaps


def _metric(blocks: RDD, task: str) -> float:
    """Root mean square error, or log loss."""

    def errors(block: trees.Block) -> tuple[float, int]:
        if task == "forecast":
            each = (block.label - block.total) ** 2
        else:
            each = np.logaddexp(0, -2 * (2 * block.label - 1) * block.total)
        return math.fsum(each), len(each)

    sums, counts = zip((0.0, 0), *blocks.map(errors).collect())  # two numbers for thousands of rows
    mean = math.fsum(sums) / sum(counts) if sum(counts) else math.nan
    return math.sqrt(mean) if task == "forecast" else mean


def _further(blocks: RDD, forests: list[list[trees.Tree]], steps: list[float], depth: int) -> RDD:
    """``blocks`` with the predictions of ``forests`` added to theirs."""
    known = [(tree.feature, tree.cut, tree.gain[:0], step / len(forest) * tree.value) for forest, step in zip(forests, steps) for tree in forest]
    shared = blocks.context.broadcast(known)

    def add(block: trees.Block) -> trees.Block:
        total = block.total
        for feature, cut, none, value in shared.value:
            total = total + value[trees.Tree(feature, cut, none, none).place(block.bins, depth)]
        return replace(block, total=total)

    return blocks.map(add).persist(StorageLevel.MEMORY_AND_DISK)


def _ensemble(spark: SparkSession, forests: list[list[trees.Tree]], steps: list[float], cuts: list[np.ndarray], task: str,
              settings: models.BoostSettings) -> GBTRegressionModel | GBTClassificationModel:
    """One boosted-tree model of all trees of ``forests``, loaded from a table of their nodes as MLlib saves it."""
    parts, weights = [], []
    for forest, step in zip(forests, steps):
        for tree in forest:
            there = np.zeros(len(tree.feature), bool)
            there[0] = True
            parted = np.flatnonzero(tree.feature >= 0)
            there[2 * parted + 1] = there[2 * parted + 2] = True
            number, own = np.cumsum(there) - 1, np.flatnonzero(there)
            inner = tree.feature[own] >= 0
            below = np.where(inner, 2 * own + 1, 0)
            limit = np.array([cuts[f][b] if f >= 0 else 0.0 for f, b in zip(tree.feature[own], tree.cut[own])])
            parts.append(pa.table({
                "tree": np.full(len(own), len(weights), np.int32), "id": number[own].astype(np.int32), "prediction": tree.value[own],
                "rows": tree.sums[own, 0].astype(np.int64), "weight": tree.sums[own, 1], "gap": tree.sums[own, 2],
                "gain": np.where(inner, tree.gain[own], -1.0), "left": np.where(inner, number[below], -1).astype(np.int32),
                "right": np.where(inner, number[np.where(inner, below + 1, 0)], -1).astype(np.int32),
                "feature": tree.feature[own], "limit": limit}))
            weights.append(step / len(forest))
    path = f"{shared_dir(spark)}/fleetwear/ensembles/{uuid.uuid4().hex}"
    # The squares that make up a node's impurity are not kept, as neither predictions nor importances need them.
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(F.col("feature") >= 0, F.array("limit")).otherwise(
        F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    spark.createDataFrame(pa.concat_tables(parts)).select(F.col("tree").alias("treeID"), F.struct(
        "id", "prediction", F.lit(0.0).alias("impurity"), F.array("weight", "gap", F.lit(0.0)).alias("impurityStats"),
        F.col("rows").alias("rawCount"), "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
        split.alias("split")).alias("nodeData")).coalesce(1).write.parquet(f"{path}/data")
    kind, group = (GBTRegressionModel, "regression") if task == "forecast" else (GBTClassificationModel, "classification")
    columns = {"predictionCol": "prediction"} if task == "forecast" else {
        "predictionCol": "predicted_class", "probabilityCol": "probability_vec", "rawPredictionCol": "raw_vec"}

    def described(name: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": f"{name.split('.')[-1]}_{uuid.uuid4().hex[:12]}", "defaultParamMap": {}, **more})

    shape = {"featuresCol": "features_vec", "labelCol": "label", "maxDepth": settings.max_depth, "impurity": "variance"}
    each = described("regression.DecisionTreeRegressionModel", paramMap=shape, numFeatures=len(cuts))
    spark.createDataFrame([(k, each, weight) for k, weight in enumerate(weights)], "_1 int, _2 string, _3 double").coalesce(
        1).write.parquet(f"{path}/treesMetadata")
    whole = described(f"{group}.{kind.__name__}", paramMap={**shape, **columns, "stepSize": settings.step_size}, numFeatures=len(cuts),
                      numTrees=len(weights))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return kind.load(path)


def labelled(features: DataFrame, task: str, horizon: int = FAILURE_HORIZON, positive_weight: float = 1.0) -> DataFrame:
    """Feature rows with the label of ``task`` (forecast or failure) and their weight."""
    if task == "forecast":
        return models.rul_training_rows(features).withColumn("weight", F.lit(1.0))
    return models.failure_training_rows(features, horizon=horizon, positive_weight=positive_weight)


def boost(task: str, train: DataFrame, validation: DataFrame | None = None, manifest: list[str] | None = None,
          settings: models.BoostSettings = models.BoostSettings(), max_rounds: int | None = None, patience: int = 50,
          horizon: int = FAILURE_HORIZON) -> Boosted:
    """Boosts ``task``, forecast or failure, on feature rows until ``patience`` rounds in a row bring no lower validation error,
    or for ``max_rounds`` (by default those of the settings). The model keeps the rounds up to the best one.

    Without ``validation``, all rounds run and are kept. The first round counts in full, each tree of the later ones by the
    step size. Failing rows weigh more in training, not in validation. The same rows give the same model, in whatever partitions.
    Both tables are read a few times, and once more every ``CUT`` rounds.
    """
    spark, manifest, max_rounds = train.sparkSession, manifest or feature_manifest(), max_rounds or settings.max_iter
    cuts = trees.cuts_between_bins(train, manifest, settings.max_bins)
    copied = settings.trees > 1 and train.count() <= trees.FEW
    fresh = [trees.binned(labelled(train, task, horizon, settings.positive_weight), manifest, cuts, settings.trees if copied else 1)]
    if validation is not None:
        fresh.append(trees.binned(labelled(validation, task, horizon, 1.0), manifest, cuts))
    held = [blocks.map(lambda block: block).persist(StorageLevel.MEMORY_AND_DISK) for blocks in fresh]
    forests, steps, metrics, best, spent = [], [], [], 0, []
    while len(forests) < max_rounds and (validation is None or len(forests) - best < patience):
        forest = trees.Forest(settings.trees, settings.max_depth, settings.min_instances_per_node, settings.max_bins, len(manifest),
                              settings.feature_subset, settings.seed + len(forests))
        forests.append(forest.grow(held[0], _gaps(task), copied))
        for blocks in spent:  # those before have been read by now
            blocks.unpersist()
        steps.append(min(1.0, settings.trees * settings.step_size) if len(forests) > 1 else 1.0)
        again = len(forests) % CUT == 0
        new = (forests, steps) if again else (forests[-1:], steps[-1:])
        spent, held = held, [_further(blocks, *new, settings.max_depth) for blocks in (fresh if again else held)]
        if validation is None:
            best = len(forests)
        else:
            metrics.append(_metric(held[1], task))
            if metrics[-1] < min(metrics[:-1], default=float("inf")):
                best = len(forests)
        if not copied:
            free_shuffles(spark)
    for blocks in spent + held:
        blocks.unpersist()
    return Boosted(PipelineModel([models.assembler(manifest), _ensemble(spark, forests[:best], steps[:best], cuts, task, settings)]),
                   best, metrics)
