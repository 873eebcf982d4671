import datetime as dt

from fleetwear.operators import quality
from fleetwear.schema import ENGINE_READINGS, MEASUREMENTS, SCORE_REQUESTS
from helpers import readings_frame


def test_validate_readings_lists_broken_columns_in_order(spark):
    df = readings_frame(spark, [(1, 1, {}), (0, 2, {"s3": None}), (2, -1, {"op1": float("nan")}), (0, 2, {"s3": None})])
    got = sorted(tuple(r["failed"]) for r in quality.validate_readings(df).collect())
    assert got == sorted([("engine_id", "s3"), ("engine_id", "s3"), ("cycle", "op1")])
    counts = {r["rule"]: r["n_failed"] for r in quality.failure_counts(df).collect()}
    assert counts["engine_id"] == 2 and counts["cycle"] == 1 and counts["s3"] == 2 and counts["s1"] == 0


def test_current_readings_latest_arrival_then_smallest_values(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    base = [1.0] * len(MEASUREMENTS)

    def row(cycle, arrival, op1, s21=1.0):
        vals = list(base)
        vals[0], vals[-1] = op1, s21
        return tuple([5, cycle, t1, arrival] + vals)

    df = spark.createDataFrame([row(1, t1, 3.0), row(1, t2, 9.0), row(1, t2, 4.0), row(2, t1, 1.0, 7.0),
                                row(2, t1, 1.0, 6.0), row(2, t1, 1.0, 6.0)], ENGINE_READINGS)
    got = {r["cycle"]: (r["op1"], r["s21"]) for r in quality.current_readings(df).collect()}
    assert got == {1: (4.0, 1.0), 2: (1.0, 6.0)}


def _request(spark, rows):
    return spark.createDataFrame(rows, SCORE_REQUESTS)


def _reading(cycle, **over):
    vals = {m: 1.0 for m in MEASUREMENTS}
    vals.update(over)
    return tuple([cycle] + [vals[m] for m in MEASUREMENTS])


def test_request_reasons_and_status(spark):
    t = dt.datetime(2026, 1, 1)
    ok = [_reading(c) for c in range(1, 31)]
    rows = [(1, 3, t, ok), (2, -1, t, ok), (3, 3, t, []), (4, 3, t, ok[:5] + [_reading(6, s21=None)]),
            (5, 3, t, [_reading(c) for c in range(1, 52)]), (6, 3, t, ok[:8]), (7, 3, t, [_reading(0)] + ok[:12]),
            (1, 3, t, ok)]
    got = {r["request_id"]: r for r in quality.validate_requests(_request(spark, rows)).collect()}
    assert len(got) == 7
    assert got[1]["valid"] and got[2]["reasons"] == ["engine_id"] and got[3]["reasons"] == ["window_empty"]
    assert got[4]["reasons"] == ["missing_field"] and got[5]["reasons"] == ["window_too_long"]
    assert got[7]["reasons"] == ["cycle"]
    status = {r["request_id"]: r["status"] for r in quality.request_status(_request(spark, rows)).collect()}
    assert status == {1: "scorable", 2: "invalid", 3: "invalid", 4: "invalid", 5: "invalid", 6: "unscorable", 7: "invalid"}


def test_ingest_can_stop_on_invalid_rows(spark, small):
    import pytest
    from fleetwear.plans import history
    with pytest.raises(ValueError):
        history.ingest_training_history(spark, small, fail_on_invalid=True)
    labelled = history.ingest_training_history(spark, small)
    assert labelled.filter("engine_id <= 0 OR cycle <= 0").count() == 0
    assert labelled.groupBy("engine_id").agg({"rul": "min"}).filter("`min(rul)` != 0").count() == 0


def test_ten_readings_are_unscorable_eleven_scorable(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, 3, t, [_reading(c) for c in range(1, 11)]), (2, 3, t, [_reading(c) for c in range(1, 12)])]
    status = {r["request_id"]: r["status"] for r in quality.request_status(_request(spark, rows)).collect()}
    assert status == {1: "unscorable", 2: "scorable"}
