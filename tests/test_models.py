import time
from dataclasses import replace
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from fleetwear.operators import features as fe
from fleetwear.operators import boosting, metrics, models, split
from fleetwear.operators.quality import current_readings
from fleetwear.plans import training
from helpers import random_fleet

SETTINGS = models.BoostSettings(max_iter=3, max_depth=4, trees=2)


@pytest.fixture(scope="module")
def fleet(spark):
    feats = fe.build_features(current_readings(random_fleet(spark, units=10, cycles=60, wear=2.0))).cache()
    tr, va = split.train_validation(feats, split.pick_validation_units(feats))
    return tr.cache(), va.cache()


def test_classifier_probabilities(spark, fleet):
    tr, va = fleet
    model = boosting.boost("failure", tr, settings=SETTINGS).model
    prob = models.predict_failure(model, va).withColumn("label", fe.failure_expr("rul"))
    lo, hi = prob.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert metrics.roc_auc(prob).first()["auc"] > 0.5


def test_predicting_without_a_model_is_an_error(spark, fleet):
    with pytest.raises(RuntimeError):
        models.predict_rul(None, fleet[1])
    with pytest.raises(RuntimeError):
        models.predict_failure(None, fleet[1])
    assert models.feature_importance(None) == []


def test_validation_units_are_reproducible_and_sized(spark, fleet):
    tr, va = fleet
    rows = tr.unionByName(va)
    a = sorted(r[0] for r in split.pick_validation_units(rows).collect())
    b = sorted(r[0] for r in split.pick_validation_units(rows.repartition(7).orderBy(F.rand(1))).collect())
    assert a == b and len(a) == 2
    audit = split.split_audit(rows, tr, va).first()
    assert (audit["n_engines"], audit["n_overlap"], audit["n_missing"], audit["n_validation"]) == (10, 0, 0, 2)


def _values(rows, column):
    return {(r["engine_id"], r["cycle"]): r[column] for r in rows.select("engine_id", "cycle", column).collect()}


@pytest.mark.parametrize("task", ["forecast", "failure"])
def test_boosting_copies_its_rows_only_for_rounds_to_come(spark, fleet, monkeypatch, task):
    """Held rows are as large as the feature table. Holding them in between changes nothing in the model."""
    def copies():
        cached = spark.sparkContext._jsc.getPersistentRDDs().keySet()
        return {*Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("**/rdd-*"), *cached}

    tr, va = fleet
    assert tr.count() and va.count()  # cached from here on
    before = copies()
    monkeypatch.setattr(boosting, "CUT", 3)
    plain = boosting.boost(task, tr, va, settings=SETTINGS)
    assert not copies() - before
    monkeypatch.setattr(boosting, "CUT", 2)
    held = boosting.boost(task, tr, va, settings=SETTINGS)
    assert held.metrics == plain.metrics and len(held.metrics) == 3


@pytest.mark.parametrize("task", ["forecast", "failure"])
def test_boosting_depends_on_the_rows_alone(spark, fleet, monkeypatch, task):
    """Neither their partitions nor whether each tree has a task of its own change the model."""
    tr, va = fleet
    one = boosting.boost(task, tr.coalesce(1), va, settings=SETTINGS)
    monkeypatch.setattr(boosting.trees, "FEW", 0)
    other = boosting.boost(task, tr.repartition(5), va, settings=SETTINGS)
    assert one.metrics == other.metrics and len(one.metrics) == 3


def test_rows_get_their_split_before_they_grow_into_features(spark, small, monkeypatch):
    written, write = [], training.tables.write_table
    monkeypatch.setattr(training.tables, "write_table", lambda df, *args, **kwargs: written.append(df) or write(df, *args, **kwargs))
    both, tr, va = training.prepared_splits(spark, small)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and plan.index("Window") < plan.index("Join")  # the plan begins with its last step
    assert tr.count() + va.count() == both.count() and tr.join(va, "engine_id").isEmpty()


def test_written_features_leave_no_shuffle_files_behind(spark, small):
    """They would add to those of training and of the queries that use the models."""
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return {f for f in files.split() if "shuffle_" in f}

    before = shuffled()
    rows = training.prepared_splits(spark, small)
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffled() - before and not rows[0].isEmpty()


def test_models_are_fitted_in_turn_on_many_rows(spark, monkeypatch):
    rows = spark.range(20)
    assert training.fits_at_once(rows) == 2
    monkeypatch.setattr(training, "SIDE_BY_SIDE", 19)
    assert training.fits_at_once(rows) == 1


FEW = ["cycle_norm", "s11", "s4"]
