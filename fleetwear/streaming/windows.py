"""Per-engine scoring windows kept from a stream of readings.

Each micro-batch merges its valid readings into a buffer table that holds, per engine, the latest
``n`` readings by cycle (re-sent cycles resolved as in a full load: latest arrival wins, ties to the
smallest measurements). A reading older than a full buffer falls out by itself. Engines that got a new
reading emit a request-shaped row: their buffered window in cycle order, at most ``n`` readings, so
no group is ever larger than the window. The buffer table is partitioned by a hash bucket of
engine_id and only touched buckets are rewritten; emitted rows go to their micro-batch's partition,
so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwear.operators import quality, sequence
from fleetwear.schema import KEY, MAX_WINDOW_READINGS, MEASUREMENTS, ORDER
from fleetwear.session import work_path
from fleetwear.sources.tables import path_exists
from fleetwear.streaming.sources import read_stream

BUFFER_COLUMNS = [KEY, ORDER, "received_at"] + MEASUREMENTS


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64(F.col(KEY)), F.lit(n_buckets)).cast("int")


def as_requests(buffer: DataFrame) -> DataFrame:
    """Buffered readings as one scoring request per engine: the window in cycle order, submitted when its newest reading came."""
    elem = F.struct(*[F.col(c) for c in [ORDER] + MEASUREMENTS])
    g = buffer.groupBy(KEY).agg(F.array_sort(F.collect_list(elem)).alias("window"), F.min(ORDER).alias("first_cycle"),
                              F.max(ORDER).alias("last_cycle"), F.max("received_at").alias("submitted_at"))
    return g.select(F.xxhash64(F.col(KEY), F.col("window")).alias("request_id"), KEY, "submitted_at", "first_cycle", "last_cycle",
                    F.size("window").cast("bigint").alias("n_readings"), "window")


def update_buffers(batch: DataFrame, root: str, batch_id: int, n: int = 30, n_buckets: int = 64,
                   idle_days: int | None = None) -> DataFrame | None:
    """Merge one micro-batch of raw readings into the buffers and return the windows it emits, None without a valid reading.

    With ``idle_days``, engines whose newest reading came that long before the batch's newest one leave the buffers that the
    batch touches.
    """
    if n > MAX_WINDOW_READINGS:
        raise ValueError(f"a window holds at most {MAX_WINDOW_READINGS} readings")
    spark = batch.sparkSession
    good, _ = quality.split_quarantine(batch)
    fresh = quality.latest_per_reading(good).withColumn("bucket", _bucket(n_buckets)).cache()
    # At most n_buckets ids: a bounded list used as a literal filter, so the scan prunes partitions.
    touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
    if not touched:  # no valid reading in this batch
        fresh.unpersist()
        return None
    table = f"{root}/buffers"
    merged_in = fresh.select(*BUFFER_COLUMNS)
    if path_exists(spark, table):
        merged_in = merged_in.unionByName(spark.read.parquet(table).filter(F.col("bucket").isin(touched))
                                          .select(*BUFFER_COLUMNS))
    merged = quality.latest_per_reading(merged_in)
    located = sequence.positions(merged, [KEY], [ORDER])
    kept = located.filter(F.col("n_rows") - F.col("pos") < n).select(*BUFFER_COLUMNS).withColumn("bucket", _bucket(n_buckets))
    if idle_days is not None:
        now = fresh.agg(F.max("received_at").alias("now"))
        newest = F.max("received_at").over(Window.partitionBy(KEY))  # over one window of readings at most
        kept = kept.withColumn("newest", newest).join(F.broadcast(now), F.expr(f"newest >= now - INTERVAL {int(idle_days)} DAYS")).drop("newest", "now")
    staged = f"{root}/staging/batch={batch_id}"
    kept.write.mode("overwrite").partitionBy("bucket").parquet(staged)
    buffers = spark.read.parquet(staged)
    buffers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)
    engines = fresh.select(KEY).distinct()
    place = f"{root}/emitted/batch={batch_id}"
    as_requests(buffers.join(engines, KEY, "left_semi")).write.mode("overwrite").parquet(place)
    fresh.unpersist()
    return spark.read.parquet(place)


def stream_windows(spark: SparkSession, data_dir: str, n: int = 30, files_per_batch: int | None = None) -> DataFrame:
    """Run the window stream over the folder's readings; returns each engine's current window."""
    root = work_path(spark, data_dir, "streams", f"windows_{n}")

    def write(batch: DataFrame, batch_id: int):
        update_buffers(batch, root, batch_id, n)

    q = (read_stream(spark, data_dir, "engine_readings", files_per_batch).writeStream
         .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return as_requests(spark.read.parquet(f"{root}/buffers"))


def emitted_windows(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Every window the stream emitted, one row per engine and micro-batch that updated it."""
    return spark.read.parquet(work_path(spark, data_dir, "streams", f"windows_{n}", "emitted"))
