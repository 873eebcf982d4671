"""Scoring jobs: all requests at once, generated windows, holdout evaluation and a replay of a past date."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import alerts, features as fe, holdout, metrics, models, monitoring, quality, reports, scoring, synth
from fleetwear.plans import holdout as holdout_plan
from fleetwear.plans import score_log
from fleetwear.plans.training import fit_best_round, fits_at_once, model_root, prepared_splits, train_models, trained_models
from fleetwear.schema import KEY, MAX_WINDOW_READINGS, ORDER
from fleetwear.session import free_shuffles, work_path
from fleetwear.sources import alert_sink, model_store, tables


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, append actionable results to the alert log, return one row per request."""
    ms = trained_models(spark, data_dir)
    scored = scoring.score_windows(tables.load(spark, data_dir, "score_requests"), ms.rul, ms.failure,
                                   score_log.thresholds(spark, data_dir))
    path = work_path(spark, data_dir, "tables", "scored_requests")
    scored.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    alert_sink.append_alerts(alerts.actionable(result.filter(F.col("status") == "scored")),
                             work_path(spark, data_dir, "scoring_alert_log"))
    return result.select(*scoring.SCORE_COLUMNS)


def rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scorable request with the models and thresholds that training saved last, and log its alerts once."""
    ms = model_store.load_models(spark, model_root(spark, data_dir))
    saved = ms.thresholds
    if saved is None:
        raise FileNotFoundError("the remaining-life model was saved without thresholds")
    scored = scoring.score_windows(tables.load(spark, data_dir, "score_requests"), ms.rul, ms.failure, saved)
    root = work_path(spark, data_dir, "tables")
    tables.write_table(alerts.attach_thresholds(scored.filter(F.col("status") == "scored"), saved), root, "rescored_requests")
    result = tables.read_table(spark, root, "rescored_requests")
    alert_sink.append_alerts(alerts.actionable(result), work_path(spark, data_dir, "rescoring_alert_log"))
    return result.select("request_id", KEY, "forecast", "anomaly_score", "warning", "critical", "anomaly_level",
                         "failure_probability", "alert_level")


def retrain_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models anew, save them with fresh thresholds, and score every request from that saved state."""
    train_models(spark, data_dir)
    free_shuffles(spark)
    return rescore(spark, data_dir)


def score_generated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and score a window for every spec; those that cannot be scored stay as rows without results.

    status is rejected (unknown stage), unscorable (fewer than 11 or more than 50 readings) or scored.
    """
    ms = trained_models(spark, data_dir)
    status = F.when(synth.stage_check().isNotNull(), "rejected").when(
        F.col("window_size").between(11, MAX_WINDOW_READINGS), "scored").otherwise("unscorable")
    specs = tables.load(spark, data_dir, "window_specs").withColumn("status", status)
    windows = synth.generated_windows(specs.filter("status = 'scored'"), tables.load(spark, data_dir, "stage_profiles"))
    # The engine plays no part in a generated window, so a spec without a real one is scored all the same.
    requests = windows.withColumns({KEY: F.lit(1).cast("bigint"), "submitted_at": F.lit(None).cast("timestamp")})
    results = ["forecast", "failure_probability", "anomaly_score", "anomaly_level", "alert_level"]
    scored = scoring.score_windows(requests, ms.rul, ms.failure, score_log.thresholds(spark, data_dir))
    return specs.select("request_id", KEY, "stage", "status").join(scored.select("request_id", *results), "request_id", "left")


def backtest_fleet(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """What the models would have said on a past date about the engines still running, next to what became of them.

    Trains only on readings received by ``cutoff`` of engines that had failed by then; each other engine with more than
    10 such readings is scored on its newest 30. Needs at least two failed engines, one of them for validation.
    """
    good, _ = quality.split_quarantine(tables.load(spark, data_dir, "engine_readings"))
    at = F.lit(cutoff).cast("timestamp")
    ends = monitoring.failures(good).withColumn("failed", F.col("failed_at") <= at).select(KEY, F.col("last_cycle").alias("end"), "failed")
    known = quality.latest_per_reading(good.filter(F.col("received_at") <= at)).drop("received_at")
    root = work_path(spark, data_dir, "tables")
    tables.write_table(known.join(ends, KEY), root, "backtest_readings")
    known = tables.read_table(spark, root, "backtest_readings")
    _, tr, va = prepared_splits(spark, data_dir, readings=known.filter("failed").drop("failed", "end"), name="backtest_features")
    with ThreadPoolExecutor(max_workers=fits_at_once(tr)) as pool:
        rul, failure = [found[0] for found in pool.map(lambda task: fit_best_round(task, tr, va), ("forecast", "failure"))]
    window = fe.latest_readings(known.filter("NOT failed").drop("failed")).withColumn("pos", -F.col("recency"))
    last = fe.window_features(window, key=KEY).filter("recency = 1")
    scored = models.predict_failure(failure, models.predict_rul(rul, last), out="failure_probability")
    return scored.select(KEY, F.col(ORDER).alias("last_cycle"), (F.col("end") - F.col(ORDER)).alias("true_rul"),
                         F.greatest("prediction", F.lit(0.0)).alias("forecast"), "failure_probability")


def holdout_evaluation(spark: SparkSession, data_dir: str, min_lines: int = 11) -> DataFrame:
    """Score each holdout unit's last reading with the trained regressor against its uncapped truth."""
    ms = trained_models(spark, data_dir, require=("rul",))
    good, _ = holdout_plan.valid_holdout(spark, data_dir)
    truth = holdout_plan.read_truth(spark, data_dir)
    paired = holdout.readings_with_truth(good, truth)
    # One row per (file, unit, cycle): repeated lines of a unit carry the same reading.
    units = paired.withColumn("unit", F.struct("file", KEY)).dropDuplicates(["unit", ORDER])
    counts = units.groupBy("unit").agg(F.count(F.lit(1)).alias("n_lines"))
    feats = fe.build_features(units.drop("file").withColumnRenamed(KEY, "_engine").withColumnRenamed("unit", KEY),
                              cap=None)
    last = feats.filter(F.col("pos") == F.col("n_rows"))
    pred = models.predict_rul(ms.rul, last).select(
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"), F.col("true_rul").cast("double").alias("actual"))
    pred = pred.filter(F.col("actual").isNotNull())
    m = metrics.regression_metrics(pred).select("rmse", "mae", "r2", F.col("n_rows").cast("double").alias("n_units"))
    excluded = counts.agg(F.count_if(F.col("n_lines") < min_lines).cast("double").alias("n_excluded"))
    out = m.crossJoin(excluded)
    return out.unpivot([], out.columns, "metric", "value")


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate windows per wear stage, score them and report distributions by stage.

    Rows: one per (stage, statistic) with the per-stage summary, and level counts per stage.
    """
    ms = trained_models(spark, data_dir)
    windows = synth.generated_windows(tables.load(spark, data_dir, "window_specs"),
                                      tables.load(spark, data_dir, "stage_profiles"))
    windows = windows.withColumn("submitted_at", F.lit(None).cast("timestamp"))
    scored = scoring.score_windows(windows, ms.rul, ms.failure, score_log.thresholds(spark, data_dir))
    stages = windows.select("request_id", "stage")
    rows = scored.filter(F.col("status") == "scored").join(stages, "request_id")
    summary = reports.score_summary(rows)
    counts = reports.level_counts(rows)
    wide = counts.groupBy("stage").pivot("level", ["low", "medium", "high", "NORMAL", "WARNING", "CRITICAL"]).agg(F.sum("n"))
    return summary.join(wide.fillna(0), "stage", "left")
