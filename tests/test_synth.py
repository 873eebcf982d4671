from pyspark.sql import functions as F

from fleetwear.operators import synth
from fleetwear.schema import MEASUREMENTS
from fleetwear.sources import tables


def test_generated_readings_bounds_moments_and_determinism(spark, data_root):
    d = f"{data_root}/sf0.01"
    specs, prof = tables.load(spark, d, "window_specs"), tables.load(spark, d, "stage_profiles")
    out = synth.synth_readings(specs, prof)
    accepted = specs.filter(F.col("stage").isin("healthy", "mid", "critical"))
    assert out.count() == accepted.agg(F.sum("window_size")).first()[0]
    again = synth.synth_readings(specs.repartition(5), prof)
    assert sorted(map(str, out.collect())) == sorted(map(str, again.collect()))
    long = out.join(accepted.select("request_id", "stage"), ["request_id", "stage"]).unpivot(
        ["request_id", "stage", "cycle"], MEASUREMENTS, "channel", "value")
    j = long.join(prof, ["stage", "channel"]).withColumn("i", F.col("cycle") - F.col("cycle_offset"))
    e = F.col("value") - F.col("mean") - F.col("drift") * (F.col("i") + 1)
    assert j.filter(F.abs(e) > 6 * F.col("noise") + 0.00005).count() == 0
    z = j.filter(F.col("noise") > 0.01).select((e / F.col("noise")).alias("z")).agg(F.avg("z"), F.stddev("z")).first()
    assert abs(z[0]) < 0.05 and abs(z[1] - 1) < 0.05
    rejected = {r["reason"]: r["n_specs"] for r in synth.rejected_specs(specs).collect()}
    assert sum(rejected.values()) == specs.count() - accepted.count()
