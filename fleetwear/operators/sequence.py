"""Exact row positions and trailing-window partitions that never put one long unit into one task.

A per-unit window (``Window.partitionBy(engine_id)``) sends every row of a unit to a single task, so a
unit holding a large share of the data becomes one huge task. Instead, rows are cut into blocks of
consecutive order values. A small table of per-block counts gives each block its starting position,
which yields the exact 1-based position of every row. Rows are then regrouped into blocks of
consecutive positions, and the last ``halo`` rows of each block are also copied, as read-only
context, into the next one. Window functions partitioned by (unit, block) and ordered by position
then see exactly the rows a per-unit window would see for any frame of up to ``halo`` preceding rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.session import shared_dir

# Order values (cycles) per block. Large enough that a block is a sizeable task, small enough
# that one block always fits in executor memory.
DEFAULT_BLOCK = 65536


def _block_starts(counts: DataFrame, part: list[str], blk_cols: list[str]) -> DataFrame:
    """Per block: rows before it in its unit (``_start``), the unit's rows and largest order value.

    With a unit key the prefix runs over each unit's blocks. Without one (a single sequence over all
    rows) the block table is range-partitioned into ordered ranges, prefix-summed within each range,
    and offset by the totals of earlier ranges, a table with one row per range.
    """
    if part:
        unit = Window.partitionBy(*part)
        ordered = unit.orderBy(*blk_cols).rowsBetween(Window.unboundedPreceding, -1)
        return counts.select(*part, *blk_cols, F.coalesce(F.sum("_cnt").over(ordered), F.lit(0)).alias("_start"),
                             F.sum("_cnt").over(unit).alias("n_rows"), F.max("_bmax").over(unit).alias("last_order"))
    ranges = max(1, counts.sparkSession.sparkContext.defaultParallelism)
    ranged = counts.repartitionByRange(ranges, *blk_cols).withColumn("_g", F.spark_partition_id())
    # Written once and read for both uses below: planned twice, each copy would sample range bounds of its own.
    path = f"{shared_dir(counts.sparkSession)}/fleetwear/positions/{uuid.uuid4().hex}"
    ranged.write.parquet(path)
    ranged = counts.sparkSession.read.schema(ranged.schema).parquet(path)
    local = Window.partitionBy("_g").orderBy(*blk_cols).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("_cnt").over(local), F.lit(0)))
    totals = ranged.groupBy("_g").agg(F.sum("_cnt").alias("_gc"), F.max("_bmax").alias("_gm"))
    earlier = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = totals.select("_g", F.coalesce(F.sum("_gc").over(earlier), F.lit(0)).alias("_goff"),
                           F.sum("_gc").over(everything).alias("n_rows"), F.max("_gm").over(everything).alias("last_order"))
    # One row per range: a table bounded by the number of ranges, so it is broadcast.
    j = ranged.join(F.broadcast(totals), "_g")
    return j.select(*blk_cols, (F.col("_goff") + F.col("_local")).alias("_start"), "n_rows", "last_order")


def blocked(df: DataFrame, part: list[str], order: list[str], halo: int, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows with their position and the blocks that need them.

    ``part`` lists the unit columns (may be empty for one sequence over all rows). Rows are ordered by
    ``order``; its last column must be an integer and unique within the rest of the key. Output adds:
    ``pos`` (1-based position in the unit), ``n_rows`` (rows in the unit), ``last_order`` (largest
    value of the last order column in the unit), ``_tb`` (target block), ``_ctx`` (true for a copy
    that only serves as context). Window over ``part + ['_tb']`` ordered by ``pos``, then drop rows
    with ``_ctx``.

    Positions come from blocks of order values and their counts; rows are then regrouped into blocks
    of ``block_size`` consecutive positions, the last ``halo`` rows of each block also going to the
    next block as context.
    """
    if halo >= block_size:
        raise ValueError("halo must be smaller than the block size")
    df = df.drop(*[c for c in ("pos", "n_rows", "last_order") if c in df.columns])
    last = order[-1]
    blk_cols = list(order[:-1]) + ["_blk"]
    key = list(part) + blk_cols
    rows = df.withColumn("_blk", F.floor(F.col(last) / F.lit(block_size)))
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_cnt"), F.max(last).alias("_bmax"))
    starts = _block_starts(counts, list(part), blk_cols)
    within = Window.partitionBy(*key).orderBy(*order)
    located = rows.join(starts, key, "inner").withColumn("pos", F.col("_start") + F.row_number().over(within))
    pb = F.floor((F.col("pos") - 1) / F.lit(block_size))
    own = F.struct(pb.alias("b"), F.lit(False).alias("c"))
    spill = F.struct((pb + 1).alias("b"), F.lit(True).alias("c"))
    in_halo = F.pmod(F.col("pos") - 1, F.lit(block_size)) >= F.lit(block_size - halo)
    targets = F.when(in_halo & F.lit(halo > 0), F.array(own, spill)).otherwise(F.array(own))
    out = located.withColumn("_t", F.explode(targets))
    return out.select(
        *[c for c in df.columns], "pos", "n_rows", "last_order",
        F.col("_t.b").alias("_tb"), F.col("_t.c").alias("_ctx"),
    )


def trailing_window(part: list[str]) -> Window:
    """The window to use over the output of :func:`blocked`."""
    return Window.partitionBy(*part, "_tb").orderBy("pos")


def finish(df: DataFrame) -> DataFrame:
    """Drop the context copies and the helper columns of :func:`blocked`."""
    return df.filter(~F.col("_ctx")).drop("_tb", "_ctx")


def positions(df: DataFrame, part: list[str], order: list[str], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Each row's exact 1-based position, unit row count and largest order value, without context copies."""
    return finish(blocked(df, part, order, halo=0, block_size=block_size))


def over_unit_window(part: list[str], order: list[str]) -> Window:
    """A plain per-unit window, for inputs whose units are bounded in size (such as scoring windows)."""
    return Window.partitionBy(*part).orderBy(*order)


def lagged(c: str | Column, k: int, w: Window) -> Column:
    return F.lag(c, k).over(w)
