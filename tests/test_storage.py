import pytest

from fleetwear.operators import alerts
from fleetwear.sources import calibrations, tables


@pytest.mark.parametrize("name", ["train_features", "MyTable", "_private"])
def test_good_table_names(name):
    assert tables.check_table_name(name) == name


@pytest.mark.parametrize("name", ["", "1table", "my-table", "a b", "x;drop"])
def test_bad_table_names_rejected_before_writing(spark, scratch, name):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        tables.write_table(df, scratch, name)


def test_table_round_trip_replaces_and_keeps_types(spark, scratch):
    df = spark.createDataFrame([(1, 4.0), (2, 5.0), (3, 6.0), (3, float("nan")), (None, None)], "a long, b double")
    tables.write_table(spark.createDataFrame([(9, 9.0)], "a long, b double"), scratch, "t")
    tables.write_table(df, scratch, "t")
    back = tables.read_table(spark, scratch, "t")
    assert back.schema == df.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    assert tables.table_exists(spark, scratch, "t") and not tables.table_exists(spark, scratch, "missing")
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, scratch, "missing")
    tables.write_table(df.limit(0), scratch, "empty")
    assert tables.read_table(spark, scratch, "empty").count() == 0


def test_thresholds_save_and_load(spark, scratch):
    rec = spark.createDataFrame([(5, 7.5, 12.5, 3.8, 0.0)], calibrations.RECORD)
    calibrations.save_thresholds(rec, f"{scratch}/th")
    back = calibrations.load_thresholds(spark, f"{scratch}/th").first()
    assert tuple(back) == (5, 7.5, 12.5, 3.8, 0.0)
    default = calibrations.load_thresholds(spark, f"{scratch}/none").first()
    assert (default["warning"], default["critical"], default["std"]) == (2.0, 3.0, None)


def _graded(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    scores = spark.createDataFrame([(1, 7, t, 5.0, 9.0, 0.9, None), (2, 7, t, 100.0, 0.1, 0.1, None),
                                    (3, 8, t, 10.0, 2.5, 0.6, None), (3, 8, t, 10.0, 2.5, 0.6, None)],
                                   "request_id long, engine_id long, scored_at timestamp, forecast double, "
                                   "anomaly_score double, failure_probability double, stage string")
    th = spark.createDataFrame([(2.0, 3.0, None)], "warning double, critical double, std double")
    return alerts.grade(alerts.distinct_scores(scores), th)
