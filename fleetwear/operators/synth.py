"""Generated sensor windows per wear stage, from window specs and stage profiles.

For spec reading i (0-based): cycle = stage offset + i, and for each channel value = mean + drift x (i + 1)
+ e, rounded to 4 decimals. e is a normal draw scaled by the channel's noise, made by the Box-Muller
transform from two uniform numbers hashed from (noise_seed, request_id, cycle, channel), so values are
the same on every run and for every partitioning. Draws are truncated at 6 standard deviations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.schema import KEY, MEASUREMENTS, ORDER, STAGES

_U53 = float(2 ** 53)
_TRUNCATE = 6.0


def _uniform(seed, request, cycle, channel: str, salt: int) -> Column:
    h = F.xxhash64(seed, request, cycle, F.lit(channel), F.lit(salt))
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / _U53


def normal_draw(seed, request, cycle, channel: str) -> Column:
    """A standard normal number determined by its four inputs, truncated to [-6, 6]."""
    u1 = _uniform(seed, request, cycle, channel, 1)
    u2 = _uniform(seed, request, cycle, channel, 2)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.least(F.lit(_TRUNCATE), F.greatest(F.lit(-_TRUNCATE), z))


def stage_check(stage="stage") -> Column:
    """Reason a spec is rejected: null_stage or unknown_stage (exact spelling required); null when accepted."""
    s = F.col(stage)
    return F.when(s.isNull(), F.lit("null_stage")).when(~s.isin(*STAGES), F.lit("unknown_stage"))


def rejected_specs(specs: DataFrame) -> DataFrame:
    """Rejected specs counted by reason."""
    return specs.withColumn("reason", stage_check()).filter(F.col("reason").isNotNull()) \
        .groupBy("reason").agg(F.count(F.lit(1)).alias("n_specs"))


def _wide_profiles(profiles: DataFrame, channels=MEASUREMENTS) -> DataFrame:
    """One row per stage with a (mean, noise, drift) struct per channel and the stage's first cycle."""
    prof = profiles.withColumn("p", F.struct("mean", "noise", "drift"))
    wide = prof.groupBy("stage").pivot("channel", list(channels)).agg(F.first("p"))
    offsets = profiles.groupBy("stage").agg(F.min("cycle_offset").alias("cycle_offset"))
    return wide.join(offsets, "stage")


def generated_windows(specs: DataFrame, profiles: DataFrame, channels=MEASUREMENTS) -> DataFrame:
    """Accepted specs with their generated ``window`` array (request-shaped), in reading order."""
    accepted = specs.filter(stage_check().isNull())
    # Three stages by construction: a bounded table, broadcast to every task.
    j = accepted.join(F.broadcast(_wide_profiles(profiles, channels)), "stage", "inner")

    def reading(i):
        cycle = F.col("cycle_offset") + i
        vals = []
        for c in channels:
            p = F.col(f"`{c}`")
            v = p["mean"] + p["drift"] * (i + 1) + p["noise"] * normal_draw(F.col("noise_seed"), F.col("request_id"), cycle, c)
            vals.append(F.round(v, 4).alias(c))
        return F.struct(cycle.cast("bigint").alias(ORDER), *vals)

    n = F.greatest(F.col("window_size"), F.lit(0))
    window = F.when(n > 0, F.transform(F.sequence(F.lit(0), (n - 1).cast("int")), reading)).otherwise(
        F.array().cast(f"array<struct<{ORDER}:bigint,{','.join(c + ':double' for c in channels)}>>"))
    return j.select("request_id", KEY, "stage", window.alias("window"))


def synth_readings(specs: DataFrame, profiles: DataFrame) -> DataFrame:
    """One generated reading row per accepted spec and position."""
    w = generated_windows(specs, profiles)
    return w.select("request_id", KEY, "stage", F.explode("window").alias("_r")).select(
        "request_id", KEY, "stage", *[F.col(f"_r.{c}").alias(c) for c in [ORDER] + MEASUREMENTS])


def window_requests(readings: DataFrame) -> DataFrame:
    """Generated readings regrouped as scoring requests (window ordered by cycle), with their stage."""
    elem = F.struct(*[F.col(c) for c in [ORDER] + MEASUREMENTS])
    g = readings.groupBy("request_id", KEY, "stage").agg(F.array_sort(F.collect_list(elem)).alias("window"))
    return g.withColumn("submitted_at", F.lit(None).cast("timestamp"))
