"""Exact rank statistics over very many values without sorting them in one task.

Values are first grouped (ties collapse into one row with counts), then placed in monotone buckets:
the binary exponent and the top 8 bits of the mantissa. Per-bucket totals form a small table whose
prefix sums give each bucket its offset; within a bucket a window adds the exact offset of each
distinct value. This serves exact quantiles, ROC AUC and average precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA_STEPS = 256
_EXP_SHIFT = 1100  # keeps exponents of every positive double above zero


def monotone_bucket(v) -> Column:
    """A bigint that never decreases as ``v`` grows: exponent and leading mantissa bits, sign-mirrored."""
    v = F.col(v) if isinstance(v, str) else v
    a = F.abs(v)
    e0 = F.floor(F.log2(a))
    e1 = F.when(a < F.pow(F.lit(2.0), e0), e0 - 1).otherwise(e0)
    e = F.when(a >= F.pow(F.lit(2.0), e1 + 1), e1 + 1).otherwise(e1)
    frac = F.floor((a / F.pow(F.lit(2.0), e) - 1) * _MANTISSA_STEPS)
    mag = (e + _EXP_SHIFT) * _MANTISSA_STEPS + frac + 1
    return (F.when(v == 0, F.lit(0)).when(v > 0, mag).otherwise(-mag)).cast("bigint")


def value_counts_with_offsets(df: DataFrame, value: str, counts: dict[str, Column]) -> DataFrame:
    """Distinct values of ``value`` with summed ``counts`` and, for each, the totals over strictly smaller values.

    Output columns: ``value``, every count name, and ``<name>_below`` for each.
    """
    names = list(counts)
    g = df.groupBy(F.col(value).alias("value")).agg(*[F.sum(c).alias(n) for n, c in counts.items()])
    g = g.withColumn("_b", monotone_bucket("value"))
    bt = g.groupBy("_b").agg(*[F.sum(n).alias(f"_bt_{n}") for n in names])
    prefix = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bt = bt.select("_b", *[F.coalesce(F.sum(f"_bt_{n}").over(prefix), F.lit(0)).alias(f"_bo_{n}") for n in names])
    within = Window.partitionBy("_b").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    j = g.join(bt, "_b", "inner")
    return j.select("value", *names, *[
        (F.col(f"_bo_{n}") + F.coalesce(F.sum(n).over(within), F.lit(0))).alias(f"{n}_below") for n in names])


def exact_quantiles(df: DataFrame, value: str, qs: list[float], names: list[str] | None = None) -> DataFrame:
    """One row of exact quantiles with linear interpolation between closest ranks (rank q x (n - 1))."""
    names = names or [f"q{i}" for i in range(len(qs))]
    vals = df.select(F.col(value).alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    ranked = value_counts_with_offsets(vals, "v", {"c": F.lit(1)})
    total = ranked.agg(F.sum("c").alias("n"))
    j = ranked.crossJoin(F.broadcast(total))

    def covers(r):
        # The value covering a 0-based rank r satisfies below <= r < below + c.
        return (F.col("c_below") <= r) & (r < F.col("c_below") + F.col("c"))

    outs = []
    for q, name in zip(qs, names):
        pos = F.lit(q) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        outs += [F.min(F.when(covers(lo), F.col("value"))).alias(f"_{name}_lo"),
                 F.min(F.when(covers(hi), F.col("value"))).alias(f"_{name}_hi"),
                 F.first(pos - lo, ignorenulls=True).alias(f"_{name}_f")]
    agg = j.agg(*outs)
    return agg.select(*[
        (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).alias(n) for n in names])
