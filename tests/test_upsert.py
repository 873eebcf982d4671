import pytest
from pyspark.sql import functions as F

from fleetwear.operators import labels, quality, upsert
from fleetwear.sources import tables
from helpers import readings_frame


def test_any_batch_split_equals_one_load(spark, small, scratch):
    raw = tables.load(spark, small, "engine_readings")
    want = labels.rul_label(quality.current_readings(raw, keep_arrival=True)).withColumn("rul", F.col("rul").cast("bigint"))
    want = want.select(*upsert.TABLE_COLUMNS)
    results = []
    for n in (1, 3):
        root = f"{scratch}/u{n}"
        for i, b in enumerate(upsert.arrival_batches(raw, n)):
            assert upsert.upsert_batch(b, root, i)
        assert not upsert.upsert_batch(raw, root, 0)
        results.append(sorted(map(str, upsert.read_upserted(spark, root).collect())))
    assert results[0] == results[1] == sorted(map(str, want.collect()))


def _table(spark, root):
    return sorted(map(str, upsert.read_upserted(spark, root).collect()))


def test_a_stop_before_the_log_entry_loses_and_doubles_nothing(spark, scratch, monkeypatch):
    first = readings_frame(spark, [(1, 1, {}), (1, 2, {"s2": 5.0})])
    second = readings_frame(spark, [(1, 2, {"s2": 4.0}), (1, 3, {}), (2, 1, {})])
    assert upsert.upsert_batch(first, scratch, 0)
    before = _table(spark, scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", _stop_at_log(type(spark).createDataFrame))
        with pytest.raises(InterruptedError):
            upsert.upsert_batch(second, scratch, 1)
    assert _table(spark, scratch) == before
    assert upsert.upsert_batch(second, scratch, 1)
    rows = {(r["engine_id"], r["cycle"]): (r["s2"], r["rul"]) for r in upsert.read_upserted(spark, scratch).collect()}
    assert rows == {(1, 1): (1.0, 2), (1, 2): (4.0, 1), (1, 3): (1.0, 0), (2, 1): (1.0, 0)}


def _stop_at_log(create):
    def stop(self, data, *args, **kwargs):
        if data:
            raise InterruptedError
        return create(self, data, *args, **kwargs)
    return stop


def test_compaction_keeps_the_table_and_the_applied_batches(spark, scratch):
    batches = [readings_frame(spark, [(1, 1, {}), (1, 2, {})]), readings_frame(spark, [(1, 2, {"op1": 0.5}), (2, 9, {})])]
    for number, batch in enumerate(batches):
        upsert.upsert_batch(batch, scratch, number)
    before = _table(spark, scratch)
    upsert.compact(spark, scratch)
    assert _table(spark, scratch) == before and not upsert.upsert_batch(batches[0], scratch, 0)
    upsert.upsert_batch(readings_frame(spark, [(2, 10, {})]), scratch, 2)
    upsert.compact(spark, scratch)
    assert upsert.read_upserted(spark, scratch).count() == len(before) + 1
