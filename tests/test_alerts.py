import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwear.functions.columns import alert_level, anomaly_level, recommended_action
from fleetwear.operators import alerts, anomaly
from fleetwear.sources import calibrations


@pytest.mark.parametrize("score,level", [(0.5, "low"), (2.0, "medium"), (2.5, "medium"), (3.0, "high"), (3.5, "high"),
                                         (float("nan"), "low"), (None, "low")])
def test_anomaly_level_cuts_are_inclusive(spark, score, level):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(anomaly_level("s", F.lit(2.0), F.lit(3.0))).first()[0] == level


@pytest.mark.parametrize("level,p,rul,expected", [
    ("low", 0.8, 5, "CRITICAL"), ("high", 0.8, 50, "CRITICAL"), ("low", 0.6, 10, "WARNING"),
    ("medium", 0.3, 80, "WARNING"), ("high", 0.3, 80, "WARNING"), ("low", 0.8, 8, "WARNING"),
    ("low", 0.6, 15, "NORMAL"), ("low", 0.6, 20, "NORMAL"), ("low", 0.2, 90, "NORMAL"),
    ("low", 0.7, 5, "WARNING"), ("low", 0.5, 5, "NORMAL")])
def test_alert_matrix(spark, level, p, rul, expected):
    df = spark.createDataFrame([(float(rul), p, level)], "f double, p double, lv string")
    got = df.select(alert_level("f", "p", "lv").alias("a")).select("a", recommended_action("a").alias("r")).first()
    assert got["a"] == expected
    assert got["r"].startswith({"CRITICAL": "Schedule", "WARNING": "Plan", "NORMAL": "Continue"}[expected])


@pytest.mark.parametrize("preds,base,expected", [
    ([42], 5.0, 0.0), ([10, 10, 10, 10], 5.0, 0.0), ([100, 90, 80, 70, 60, 50], 5.0, 0.0),
    ([100, 50, 95, 45, 90, 40], 5.0, 4.541869), ([10, 20, 5, 25], 0.0, 7.158911), ([10, 20, 5, 25], None, 7.158911)])
def test_window_volatility(spark, preds, base, expected):
    pts = spark.createDataFrame([(1, 9, i + 1, float(v)) for i, v in enumerate(preds)],
                                "request_id long, engine_id long, pos long, prediction double")
    th = spark.createDataFrame([(base,)], "std double")
    got = anomaly.window_volatility(pts, th).first()["volatility"]
    assert abs(got - expected) < 1e-5


def test_residual_scores_example(spark):
    actual, pred = [100, 90, 80, 70, 60], [95, 85, 78, 72, 55]
    df = spark.createDataFrame([(1, i + 1, float(a), float(p)) for i, (a, p) in enumerate(zip(actual, pred))],
                               "engine_id long, cycle long, actual double, prediction double")
    got = [r["score"] for r in anomaly.residual_scores(df, window=3, block_size=4).orderBy("cycle").collect()]
    assert np.allclose(got, [5, 5, 1.154701, 0.569495, 1.423737], atol=1e-6)
    perfect = df.withColumn("prediction", F.col("actual"))
    assert [r["score"] for r in anomaly.residual_scores(perfect, window=3).collect()] == [0.0] * 5


def test_residual_window_crosses_units_unless_per_unit(spark):
    rows = [(u, c, float(c * u), 0.0) for u in (1, 2) for c in range(1, 8)]
    df = spark.createDataFrame(rows, "engine_id long, cycle long, actual double, prediction double")
    across = {(r["engine_id"], r["cycle"]): r["score"] for r in anomaly.residual_scores(df, window=3, block_size=3).collect()}
    alone = {(r["engine_id"], r["cycle"]): r["score"] for r in anomaly.residual_scores(df, window=3, per_unit=True).collect()}
    r = np.array([c * u for u in (1, 2) for c in range(1, 8)], dtype=float)
    assert abs(across[(2, 1)] - 2 / np.std(r[5:8], ddof=1)) < 1e-9
    assert alone[(2, 1)] == 2.0


def test_thresholds_are_numpy_percentiles(spark):
    rng = np.random.default_rng(0)
    s = rng.gamma(2.0, 2.0, 501)
    df = spark.createDataFrame([(float(x),) for x in s], "score double")
    got = anomaly.anomaly_thresholds(df).first()
    assert abs(got["warning"] - np.percentile(s, 90)) < 1e-9 and abs(got["critical"] - np.percentile(s, 98)) < 1e-9
    assert abs(got["mean"] - s.mean()) < 1e-9 and abs(got["std"] - s.std()) < 1e-9
    approx = anomaly.approx_thresholds(df).first()
    ranks = np.sort(s)
    assert abs(np.searchsorted(ranks, approx["warning"]) - 0.9 * 500) <= 0.01 * 501 + 1


def test_current_thresholds_pick_latest_valid_json(spark):
    import datetime as dt
    d = dt.datetime
    # Made-up calibration bodies for the test, including a cut-off one.
    cal = spark.createDataFrame([
        (1, d(2026, 1, 1), '{"warning": 1.0, "critical": 2.0, "mean": 0.5, "std": 0.1}'),
        (2, d(2026, 1, 3), '{"warning": 4.0, "mean": 0.7}'),
        (3, d(2026, 1, 5), '{"warning": 9.0, "critical": '),
    ], "calibration_id long, saved_at timestamp, body string")
    got = calibrations.current_thresholds(cal).first()
    assert (got["calibration_id"], got["warning"], got["critical"], got["std"]) == (2, 4.0, 3.0, None)
    none = calibrations.current_thresholds(cal.filter("calibration_id = 3")).first()
    assert (none["calibration_id"], none["warning"], none["critical"]) == (None, 2.0, 3.0)


def test_format_scores_rounding_and_clamp(spark):
    df = spark.createDataFrame([(1, 1, -3.2, 1.23456, 0.123449), (2, 1, 12.345, float("nan"), 0.5)],
                               "request_id long, engine_id long, forecast double, anomaly_score double, failure_probability double")
    got = {r["request_id"]: r for r in alerts.format_scores(df).collect()}
    assert got[1]["forecast"] == 0.0 and got[1]["anomaly_score"] == 1.2346 and got[1]["failure_probability"] == 0.1234
    assert got[2]["anomaly_score"] is None and abs(got[2]["forecast"] - 12.35) < 0.011
