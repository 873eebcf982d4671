"""The training job and the model jobs built on it: fit, evaluate, calibrate, save and log.

Feature rows are written once to the shared folder and read back, which cuts the lineage before the
many passes that boosting makes; both splits are written the same way.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import anomaly, boosting, metrics, models, split
from fleetwear.operators import features as fe
from fleetwear.plans import history
from fleetwear.schema import FAILURE_HORIZON, KEY, ORDER, RUL_CAP, feature_manifest
from fleetwear.session import free_shuffles, work_path
from fleetwear.sources import model_store, run_log, tables

SIDE_BY_SIDE = 1_000_000  # training rows up to which both models are fitted at once


def model_root(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, data_dir, "models")


def prepared_splits(spark: SparkSession, data_dir: str, cap: int = RUL_CAP, readings: DataFrame | None = None,
                    name: str = "training_features") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(all feature rows, training rows, validation rows), written to and read from the shared folder.

    The validation units are drawn from narrow keys, and readings get their split before they grow into features: joined
    afterwards, the wide rows would be shuffled, which takes more disk than their table. They are written once: as the
    ``split=train`` and ``split=validation`` partitions of one table, each a complete table of its own. ``readings`` default
    to all current ones.
    """
    readings = history.current(spark, data_dir) if readings is None else readings
    units = split.pick_validation_units(history.split_rows(readings))
    root = work_path(spark, data_dir, "tables")
    tables.write_table(fe.build_features(split.split_by_unit(readings, units), cap=cap), root, name, partition_by=["split"])
    both = tables.read_table(spark, root, name)
    free_shuffles(spark)
    tr = both.filter(F.col("split") == "train").drop("split")
    va = both.filter(F.col("split") == "validation").drop("split")
    return both.drop("split"), tr, va


def sized(df: DataFrame, most: int = 8, least_rows: int = 5_000, rows_per_partition: int = 200_000) -> DataFrame:
    """Training rows of MLlib's models, cached in partitions that depend on the rows alone, placed by key and sorted.

    MLlib's trees sample rows for their split points partition by partition, so any other layout would give another
    model when the cluster or the shuffle settings change. Each tree level is a job of its own: few rows are
    quicker in few partitions, up to ``most``, beyond which a partition holds ``rows_per_partition``."""
    rows = df.count()
    parts = max(1, min(most, rows // least_rows), -(-rows // rows_per_partition))
    return df.repartition(parts, KEY, ORDER).sortWithinPartitions(KEY, ORDER).cache()


def fits_at_once(tr: DataFrame) -> int:
    """How many models to fit at once. Boosting runs many short jobs; with few rows, a second fit keeps the cores busy. Many rows do
    so alone, and each fit holds a copy of its own, which would go to disk."""
    return 2 if tr.count() <= SIDE_BY_SIDE else 1


def fit_best_round(task: str, tr: DataFrame, va: DataFrame, settings: models.BoostSettings = models.BoostSettings(),
                   max_rounds: int | None = None, patience: int = 50, horizon: int = FAILURE_HORIZON):
    """(model cut back to its best round, best round, rounds run, best metric) for ``task``, forecast or failure, judged on the
    validation rows after each round."""
    done = boosting.boost(task, tr, va, settings=settings, max_rounds=max_rounds, patience=patience, horizon=horizon)
    return done.model, done.best_round, len(done.metrics), done.best_metric


def train_models(spark: SparkSession, data_dir: str, run_forecast: bool = True, run_failure: bool = True,
                 settings: models.BoostSettings = models.BoostSettings(), horizon: int = FAILURE_HORIZON,
                 parallel_fits: bool = True) -> DataFrame:
    """The whole training job; returns validation metrics as (task, metric, value) rows.

    Writes the feature table and both splits, keeps each model's best round by validation error, saves the models with the manifest
    and anomaly thresholds from validation residual scores (when the regressor runs) as one version, and appends to the run log.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = time.time_ns() // 1000
    manifest = feature_manifest()
    _, tr, va = prepared_splits(spark, data_dir)

    def forecast_part():
        t0 = time.time()
        model, kept, _, _ = fit_best_round("forecast", tr, va, settings)
        fit = time.time() - t0
        pred = models.predict_rul(model, va).select(KEY, ORDER, F.col("rul").cast("double").alias("actual"), "prediction").cache()
        m = metrics.regression_metrics(pred).select("rmse", "mae", "r2")
        rows = m.unpivot([], ["rmse", "mae", "r2"], "metric", "value").select(F.lit("forecast").alias("task"), "metric", "value")
        log = [run_log.metric_rows(m.withColumns({"training_time_seconds": F.lit(fit), "best_round": F.lit(float(kept))}), run_id, started,
                                   "forecast", "gbt_regressor")]
        th = anomaly.anomaly_thresholds(anomaly.residual_scores(pred))
        th = th.select(F.lit(run_id).cast("bigint").alias("calibration_id"), "*").cache()
        log.append(run_log.metric_rows(th.drop("calibration_id").toDF(*[f"threshold_{c}" for c in th.columns[1:]]), run_id, started,
                                       "forecast", "gbt_regressor"))
        return model, rows, log, th

    def failure_part():
        t0 = time.time()
        model, kept, _, _ = fit_best_round("failure", tr, va, settings, horizon=horizon)
        fit = time.time() - t0
        prob = models.predict_failure(model, va).select(fe.failure_expr("rul", horizon).alias("label"), "probability").cache()
        auc = metrics.roc_auc(prob).select(F.col("auc").alias("auc_roc"))
        m = auc.crossJoin(metrics.classification_metrics(prob).select("f1", "precision", "recall"))
        rows = m.unpivot([], m.columns, "metric", "value").select(F.lit("failure").alias("task"), "metric", "value")
        log = [run_log.metric_rows(m.withColumns({"training_time_seconds": F.lit(fit), "best_round": F.lit(float(kept))}), run_id, started,
                                   "failure", "gbt_classifier")]
        return model, rows, log

    parts = [p for p, on in ((forecast_part, run_forecast), (failure_part, run_failure)) if on]
    with ThreadPoolExecutor(max_workers=fits_at_once(tr) if parallel_fits else 1) as pool:
        done = [f.result() for f in [pool.submit(p) for p in parts]]
    rul_model = done[0][0] if run_forecast else None
    fail_model = done[-1][0] if run_failure else None
    out = [d[1] for d in done]
    logs = [row for d in done for row in d[2]]
    model_store.save_models(spark, model_root(spark, data_dir), manifest, rul_model, fail_model, done[0][3] if run_forecast else None)
    params = spark.createDataFrame([(float(settings.max_iter), float(settings.max_depth), settings.step_size,
                                     float(settings.min_instances_per_node))],
                                   "param_max_iter double, param_max_depth double, param_step_size double, "
                                   "param_min_instances_per_node double")
    for task, name, on in (("forecast", "gbt_regressor", run_forecast), ("failure", "gbt_classifier", run_failure)):
        if on:
            logs.append(run_log.metric_rows(params, run_id, started, task, name))
    if logs:
        all_logs = logs[0]
        for extra in logs[1:]:
            all_logs = all_logs.unionByName(extra)
        run_log.append_runs(all_logs, work_path(spark, data_dir, "run_log"))
    result = out[0] if out else spark.createDataFrame([], "task string, metric string, value double")
    for extra in out[1:]:
        result = result.unionByName(extra)
    rows = result.collect()
    return spark.createDataFrame(rows, "task string, metric string, value double")


def trained_models(spark: SparkSession, data_dir: str, require=("rul", "failure")) -> model_store.ModelSet:
    """The newest saved models for this input, training them first when none exist yet."""
    root = model_root(spark, data_dir)
    if model_store.latest_version(spark, root) is None:
        train_models(spark, data_dir)
        free_shuffles(spark)  # before the models are put to use, which shuffles readings anew
    return model_store.load_models(spark, root, require=require)


def train_rul(spark: SparkSession, data_dir: str, settings: models.BoostSettings = models.BoostSettings()) -> DataFrame:
    """Fit the regressor on training units, save it with the manifest, return validation predictions."""
    _, tr, va = prepared_splits(spark, data_dir)
    model = fit_best_round("forecast", tr, va, settings)[0]
    model_store.save_models(spark, work_path(spark, data_dir, "models_rul"), feature_manifest(), rul=model)
    pred = models.predict_rul(model, va)
    return pred.select(KEY, ORDER, F.col("rul").cast("double").alias("actual"), "prediction")


def train_failure(spark: SparkSession, data_dir: str, settings: models.BoostSettings = models.BoostSettings(),
                  horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Fit the weighted classifier on training units, save it, return validation probabilities."""
    _, tr, va = prepared_splits(spark, data_dir)
    model = fit_best_round("failure", tr, va, settings, horizon=horizon)[0]
    model_store.save_models(spark, work_path(spark, data_dir, "models_failure"), feature_manifest(), failure=model)
    prob = models.predict_failure(model, va)
    return prob.select(KEY, ORDER, fe.failure_expr("rul", horizon).alias("label"), "probability")


def predict_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    ms = trained_models(spark, data_dir)
    return models.predict_rul(ms.rul, history.training_features(spark, data_dir)).select(KEY, ORDER, "prediction")


def predict_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    ms = trained_models(spark, data_dir)
    return models.predict_failure(ms.failure, history.training_features(spark, data_dir)).select(KEY, ORDER, "probability")


def feature_importance(spark: SparkSession, data_dir: str, task: str = "forecast") -> DataFrame:
    ms = trained_models(spark, data_dir)
    pairs = models.feature_importance(ms.rul if task == "forecast" else ms.failure, ms.manifest)
    return spark.createDataFrame(pairs, "feature string, importance double")


def best_iteration(spark: SparkSession, data_dir: str, max_rounds: int = 500, patience: int = 50,
                   settings: models.BoostSettings = models.BoostSettings()) -> DataFrame:
    """Rounds chosen by validation error with the patience rule, per task; saves both models cut back to their best round."""
    _, tr, va = prepared_splits(spark, data_dir)
    with ThreadPoolExecutor(max_workers=fits_at_once(tr)) as pool:
        (rul, *forecast), (fail, *failure) = pool.map(
            lambda task: fit_best_round(task, tr, va, settings, max_rounds, patience), ("forecast", "failure"))
    model_store.save_models(spark, work_path(spark, data_dir, "models_best"), feature_manifest(), rul, fail)
    return spark.createDataFrame([("forecast", *forecast), ("failure", *failure)], "task string, best_round bigint, rounds_run bigint, best_metric double")


def model_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both models with the manifest, load them back, and report each part and its check."""
    ms = trained_models(spark, data_dir)
    root = work_path(spark, data_dir, "models_roundtrip")
    version = model_store.save_models(spark, root, ms.manifest, ms.rul, ms.failure)
    back = model_store.load_models(spark, root, version)
    feats = history.training_features(spark, data_dir)
    # Both models add their column to the same rows, so nothing has to be joined to compare them.
    rul = models.predict_rul(ms.rul, feats).select(*feats.columns, F.col("prediction").alias("before"))
    failure = models.predict_failure(ms.failure, feats).select(*feats.columns, F.col("probability").alias("before"))
    differs = F.count_if(~F.col("before").eqNullSafe(F.col("after")))
    same_rul = models.predict_rul(back.rul, rul).withColumn("after", F.col("prediction")).agg(differs).first()[0] == 0
    same_failure = models.predict_failure(back.failure, failure).withColumn("after", F.col("probability")).agg(
        differs).first()[0] == 0
    rows = [(version, "rul", back.rul is not None, same_rul), (version, "failure", back.failure is not None, same_failure),
            (version, "manifest", len(back.manifest) == len(ms.manifest), back.manifest == ms.manifest)]
    return spark.createDataFrame(rows, "version string, part string, present boolean, matches boolean")


def run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the folder's recorded model runs to the run log (idempotently) and return the log."""
    path = work_path(spark, data_dir, "run_log_imported")
    run_log.append_runs(tables.load(spark, data_dir, "model_runs"), path)
    return run_log.read_runs(spark, path)
