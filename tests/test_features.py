import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwear.operators import features as fe
from fleetwear.operators import labels
from fleetwear.operators.quality import current_readings
from fleetwear.schema import MODELLED_SENSORS, feature_manifest
from helpers import random_fleet, readings_frame


def _series(spark, values, engine=1):
    return readings_frame(spark, [(engine, i + 1, {"s2": float(v)}) for i, v in enumerate(values)])


def _trend(spark, values, block_size=65536):
    out = fe.unit_windows(_series(spark, values), kinds=("trend",), block_size=block_size).orderBy("cycle")
    return [r["s2_trend"] for r in out.collect()]


def test_manifest_has_155_names_in_order():
    names = feature_manifest()
    assert len(names) == 155 and len(set(names)) == 155
    assert names[:2] == ["cycle_norm", "s2"]
    assert names[15:19] == ["s2_lag_1", "s2_lag_3", "s2_lag_5", "s2_lag_10"]
    assert names[71:75] == ["s2_rmean_5", "s2_rstd_5", "s2_rmean_10", "s2_rstd_10"]
    assert names[-1] == "s21_trend"


def test_cycle_norm_per_unit_and_without_unit(spark):
    df = readings_frame(spark, [(1, 1, {}), (1, 2, {}), (1, 3, {}), (2, 1, {}), (2, 2, {})])
    got = {(r["engine_id"], r["cycle"]): r["cycle_norm"] for r in labels.cycle_norm(df).collect()}
    assert abs(got[(1, 1)] - 1 / 3) < 1e-12 and got[(1, 3)] == 1.0 and got[(2, 1)] == 0.5
    flat = readings_frame(spark, [(1, 1, {}), (1, 2, {}), (1, 4, {})])
    assert sorted(r["cycle_norm"] for r in labels.cycle_norm(flat, key=None).collect()) == [0.25, 0.5, 1.0]
    zero = readings_frame(spark, [(1, 0, {})])
    assert [r["cycle_norm"] for r in labels.cycle_norm(zero, key=None).collect()] == [0.0]


def test_trend_exact_cases(spark):
    assert _trend(spark, [5.0] * 20) == [0.0] * 20
    assert _trend(spark, [42]) == [0.0]
    assert _trend(spark, [0, 10]) == [0.0, 10.0]
    assert abs(_trend(spark, list(range(0, 40, 2)))[-1] - 2.0) < 1e-9
    got = _trend(spark, [1, 3, 5])
    assert got[0] == 0.0 and abs(got[1] - 2) < 1e-12 and abs(got[2] - 2) < 1e-12


def test_trend_matches_numpy_polyfit(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(100, 5, 40)
    got = _trend(spark, values, block_size=11)
    for i in range(1, 40):
        window = values[max(0, i - 9): i + 1]
        slope = np.polyfit(np.arange(len(window)), window, 1)[0]
        assert abs(got[i] - slope) < 1e-9


def test_lags_count_rows_not_cycles_and_stay_in_unit(spark):
    rows = [(1, c, {"s2": float(c)}) for c in (1, 2, 5, 6, 9)] + [(2, c, {"s2": 100.0 + c}) for c in (1, 2)]
    out = fe.unit_windows(readings_frame(spark, rows), kinds=("lag", "delta", "rolling")).orderBy("engine_id", "cycle")
    r = out.collect()
    assert [x["s2_lag_1"] for x in r[:5]] == [None, 1.0, 2.0, 5.0, 6.0]
    assert r[3]["s2_lag_3"] == 1.0 and r[4]["s2_lag_5"] is None
    assert r[5]["s2_lag_1"] is None and r[6]["s2_lag_1"] == 101.0
    assert r[0]["s2_delta"] == 0.0 and r[2]["s2_delta"] == 3.0
    assert r[0]["s2_rstd_5"] == 0.0 and abs(r[1]["s2_rstd_5"] - np.std([1, 2], ddof=1)) < 1e-12
    assert abs(r[4]["s2_rmean_5"] - np.mean([1, 2, 5, 6, 9])) < 1e-12


def test_blocked_windows_equal_plain_windows(spark):
    cur = current_readings(random_fleet(spark, units=4, cycles=60))
    w = Window.partitionBy("engine_id").orderBy("cycle")
    plain = cur.withColumn("pos", F.row_number().over(w))
    plain = plain.select(*plain.columns, *fe.window_columns(w, "pos")).drop("pos")
    names = [c for c in plain.columns if c not in cur.columns]
    for block in (11, 16, 65536):
        got = fe.unit_windows(cur, block_size=block).select("engine_id", "cycle", *names)
        j = got.alias("g").join(plain.alias("p"), ["engine_id", "cycle"], "full")
        bad = j.filter(" OR ".join(f"NOT (g.{c} <=> p.{c} OR abs(g.{c} - p.{c}) < 1e-9)" for c in names))
        assert got.count() == plain.count() and bad.count() == 0


def test_build_features_drops_warmup_and_labels(spark):
    feats = fe.build_features(current_readings(random_fleet(spark, units=5, cycles=80)))
    assert feats.count() == 350
    assert feats.filter(F.col("rul") <= 30).count() == 155
    assert feats.select([F.count_if(F.col(c).isNull()).alias(c) for c in feature_manifest()]).first().asDict() == \
        {c: 0 for c in feature_manifest()}
    lo, hi = feats.agg(F.min("cycle_norm"), F.max("cycle_norm")).first()
    assert 0 < lo and hi == 1.0


def test_window_features_see_only_their_request(spark):
    base = current_readings(random_fleet(spark, units=1, cycles=30))
    a = base.withColumn("request_id", F.lit(1)).withColumn("pos", F.col("cycle"))
    b = base.withColumn("request_id", F.lit(2)).withColumn("pos", F.col("cycle")).withColumn("s2", F.col("s2") + 1000)
    got = fe.window_features(a.unionByName(b))
    assert got.filter("request_id = 1").count() == 20
    unit = fe.build_features(base).select("cycle", *[f"{s}_trend" for s in MODELLED_SENSORS])
    req = got.filter("request_id = 1").select("cycle", *[f"{s}_trend" for s in MODELLED_SENSORS])
    assert sorted(unit.collect()) == sorted(req.collect())


def test_latest_readings_recency(spark):
    df = readings_frame(spark, [(1, c, {}) for c in range(1, 41)] + [(2, c, {}) for c in (3, 5)])
    out = fe.latest_readings(df, n=30)
    assert out.filter("engine_id = 1").count() == 30 and out.filter("engine_id = 2").count() == 2
    assert out.filter("engine_id = 1 AND recency = 1").first()["cycle"] == 40


def test_global_positions_match_row_number(spark):
    from fleetwear.operators import sequence
    rows = [(u, c, {}) for u in (3, 1, 7, 2) for c in range(1, 1 + 3 * u) if c % 4 != 0]
    df = readings_frame(spark, rows).select("engine_id", "cycle")
    got = sequence.positions(df, [], ["engine_id", "cycle"], block_size=2)
    want = df.withColumn("want", F.row_number().over(Window.orderBy("engine_id", "cycle")))
    j = got.join(want, ["engine_id", "cycle"])
    assert j.count() == df.count() and j.filter("pos != want").count() == 0
    assert got.select("n_rows").distinct().first()[0] == df.count()


def test_units_of_10_11_12_rows_and_shuffled_input(spark):
    rows = [(u, c, {"s2": float(c * u)}) for u, n in ((1, 10), (2, 11), (3, 12)) for c in range(1, n + 1)]
    df = readings_frame(spark, rows)
    feats = fe.build_features(current_readings(df))
    assert {r["engine_id"]: r["count"] for r in feats.groupBy("engine_id").count().collect()} == {2: 1, 3: 2}
    shuffled = fe.build_features(current_readings(df.repartition(5).orderBy(F.rand(3))))
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, feats.collect()))
