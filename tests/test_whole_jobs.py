"""The training and scoring jobs from input tables to saved results."""

import pytest
from pyspark.sql import functions as F

from fleetwear.operators import metrics, models
from fleetwear.plans import scoring, training
from fleetwear.sources import  tables

QUICK = models.BoostSettings(max_iter=4, max_depth=4)


@pytest.fixture(scope="module")
def small(data_root):
    """The smallest tables with several validation engines and both classes among them."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def trained(spark, small):
    return {(r["task"], r["metric"]): r["value"] for r in training.train_models(spark, small, settings=QUICK).collect()}


def test_generated_windows_keep_every_spec(spark, small, trained):
    rows = scoring.score_generated_windows(spark, small).collect()
    specs = tables.load(spark, small, "window_specs")
    assert sorted(r["request_id"] for r in rows) == sorted(r["request_id"] for r in specs.collect())
    for r in rows:
        assert (r["forecast"] is not None and r["forecast"] >= 0) == (r["status"] == "scored")
        assert (r["alert_level"] is None) == (r["status"] != "scored")


def test_a_backtest_scores_running_engines_only_from_what_was_known(spark, small, monkeypatch):
    monkeypatch.setattr(scoring, "fit_best_round", lambda task, tr, va: training.fit_best_round(task, tr, va, QUICK))
    before = sorted(scoring.backtest_fleet(spark, small).collect())
    assert before and all(r["true_rul"] >= 0 and r["forecast"] >= 0 and 0 <= r["failure_probability"] <= 1 for r in before)
    load = tables.load

    def later_readings_changed(spark, data_dir, name):
        late = F.col("received_at") > F.lit("2026-03-15T00:00:00Z").cast("timestamp")
        return load(spark, data_dir, name).withColumn("s2", F.when(late, F.col("s2") * 3).otherwise(F.col("s2")))

    monkeypatch.setattr(tables, "load", later_readings_changed)
    assert before == sorted(scoring.backtest_fleet(spark, small).collect())
