import datetime as dt
import os
from pyspark.sql import functions as F

from fleetwear.operators import alerts, reports
from fleetwear.schema import ENGINE_READINGS, MEASUREMENTS, SCORE_LOG
from fleetwear.sources import calibrations, tables
from fleetwear.streaming import metrics as sm


def _split_into(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, appended one at a time to ``folder``; yields after each."""
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        rows.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
        yield p


def test_alert_counts_and_rates_stream_resume(spark, small, scratch):
    data = os.path.join(scratch, "data")
    spark.read.parquet(f"{small}/calibrations.parquet").write.parquet(f"{data}/calibrations.parquet")
    log = spark.read.schema(SCORE_LOG).parquet(f"{small}/score_log.parquet")
    # Repeat some rows, as a log that re-delivers a score does.
    log_with_repeats = log.unionByName(log.limit(20))
    for _ in _split_into(spark, log_with_repeats, f"{data}/score_log.parquet", 3):
        counts = sm.stream_alert_counts(spark, data)
        rates = sm.stream_running_rates(spark, data)
    th = calibrations.current_thresholds(tables.load(spark, data, "calibrations"))
    graded = alerts.grade(alerts.distinct_scores(log), th)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, reports.alert_counts(graded).collect()), key=str)
    want = reports.overall_rates(graded).first()
    got = rates.first()
    assert got["n_scores"] == want["n_scores"] and abs(got["anomaly_rate"] - want["anomaly_rate"]) < 1e-12
    assert abs(got["failure_rate"] - want["failure_rate"]) < 1e-12


def test_idle_engines_leave_the_buffers(spark, scratch):
    from fleetwear.streaming import windows
    day = dt.datetime(2026, 1, 1)

    def batch(number, rows):
        frame = spark.createDataFrame([(e, c, day + dt.timedelta(d), day + dt.timedelta(d), *[1.0] * len(MEASUREMENTS))
                                       for e, c, d in rows], ENGINE_READINGS)
        return windows.update_buffers(frame, scratch, number, n_buckets=1, idle_days=10)

    assert {r["engine_id"] for r in batch(0, [(1, 1, 0), (2, 1, 0)]).collect()} == {1, 2}
    assert {(r["engine_id"], r["n_readings"]) for r in batch(1, [(1, 2, 9)]).collect()} == {(1, 2)}
    batch(2, [(1, 3, 12)])
    assert {r["engine_id"] for r in spark.read.parquet(f"{scratch}/buffers").collect()} == {1}


def test_window_stream_keeps_latest_readings(spark, small, scratch):
    from fleetwear.operators import features as fe
    from fleetwear.operators.quality import current_readings
    from fleetwear.streaming import windows
    data = os.path.join(scratch, "data")
    raw = spark.read.schema(ENGINE_READINGS).parquet(f"{small}/engine_readings.parquet")
    for _ in _split_into(spark, raw, f"{data}/engine_readings.parquet", 3):
        got = windows.stream_windows(spark, data, n=30)
    want = fe.latest_readings(current_readings(raw), n=30)
    got_rows = {(r["engine_id"], e["cycle"], e["s2"]) for r in got.collect() for e in r["window"]}
    want_rows = {(r["engine_id"], r["cycle"], r["s2"]) for r in want.collect()}
    assert got_rows == want_rows
    assert got.filter("n_readings > 30").count() == 0
