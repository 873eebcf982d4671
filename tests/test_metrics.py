import itertools

import numpy as np
from pyspark.sql import functions as F

from fleetwear.operators import metrics
from fleetwear.operators.ranking import exact_quantiles, monotone_bucket


def _frame(spark, labels, probs):
    return spark.createDataFrame([(int(y), float(p)) for y, p in zip(labels, probs)], "label int, probability double")


def _auc_brute(labels, probs):
    pos = [p for y, p in zip(labels, probs) if y == 1]
    neg = [p for y, p in zip(labels, probs) if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _ap_brute(labels, probs):
    labels, probs = np.array(labels), np.array(probs)
    total, prev = 0.0, 0.0
    for t in sorted(set(probs), reverse=True):
        hit = probs >= t
        tp = (hit & (labels == 1)).sum()
        recall = tp / labels.sum()
        total += (recall - prev) * tp / hit.sum()
        prev = recall
    return total


def test_roc_and_pr_area_against_brute_force(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 300)
    probs = np.round(np.clip(rng.normal(0.3 + 0.4 * labels, 0.25), 0, 1), 2)  # rounding makes ties
    df = _frame(spark, labels, probs)
    got = metrics.roc_auc(df).first()
    assert (got["n_pos"], got["n_neg"]) == (labels.sum(), len(labels) - labels.sum())
    assert abs(got["auc"] - _auc_brute(labels, probs)) < 1e-12
    ap = metrics.average_precision(df).first()["pr_auc"]
    assert abs(ap - _ap_brute(labels, probs)) < 1e-12


def test_auc_is_null_for_one_class(spark):
    got = metrics.roc_auc(_frame(spark, [1, 1], [0.2, 0.9])).first()
    assert got["auc"] is None and got["n_neg"] == 0


def test_classification_metrics_published_counts(spark):
    # 579 true positives, 63 false positives and 41 false negatives give the published scores.
    labels = [1] * 579 + [0] * 63 + [1] * 41 + [0] * 10
    probs = [0.9] * 579 + [0.6] * 63 + [0.1] * 41 + [0.2] * 10
    got = metrics.classification_metrics(_frame(spark, labels, probs)).first()
    assert (got["tp"], got["fp"], got["fn"], got["tn"]) == (579, 63, 41, 10)
    assert abs(got["precision"] - 0.9019) < 1e-4 and abs(got["recall"] - 0.9339) < 1e-4 and abs(got["f1"] - 0.9176) < 1e-4
    edge = metrics.classification_metrics(_frame(spark, [1, 0], [0.5, 0.4999])).first()
    assert edge["tp"] == 1 and edge["fp"] == 0
    empty = metrics.classification_metrics(_frame(spark, [0, 0], [0.1, 0.2])).first()
    assert empty["precision"] == 0.0 and empty["f1"] == 0.0


def test_regression_metrics(spark):
    df = spark.createDataFrame([(10.0, 8.0), (20.0, 23.0), (30.0, 30.0)], "actual double, prediction double")
    got = metrics.regression_metrics(df).first()
    e = np.array([2.0, -3.0, 0.0])
    assert abs(got["rmse"] - np.sqrt((e ** 2).mean())) < 1e-12 and abs(got["mae"] - 5 / 3) < 1e-12
    assert abs(got["r2"] - (1 - (e ** 2).mean() / np.var([10, 20, 30]))) < 1e-12
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "actual double, prediction double")
    assert metrics.regression_metrics(const).first()["r2"] is None


def test_exact_quantiles_and_bucket_order(spark):
    vals = [0.0, -2.5, 1e-300, 3.0, 3.0, 7.999, 8.0, 1e12, -1e-5, 0.25]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    b = [r[0] for r in df.select(F.col("v"), monotone_bucket("v").alias("b")).orderBy("v").select("b").collect()]
    assert b == sorted(b)
    got = exact_quantiles(df, "v", [0.0, 0.5, 0.9, 1.0]).first()
    for i, q in enumerate([0.0, 0.5, 0.9, 1.0]):
        assert abs(got[i] - np.percentile(vals, q * 100)) <= 1e-9 * max(1, abs(got[i]))
