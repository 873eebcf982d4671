"""The incremental ingest job: readings applied batch by batch in order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.operators import upsert
from fleetwear.session import work_path
from fleetwear.sources import tables


def upsert_readings(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Apply the folder's readings as ``n_batches`` consecutive arrival ranges and return the table."""
    raw = tables.load(spark, data_dir, "engine_readings")
    # A content fingerprint keeps the applied-batch log of one input from being reused for another.
    fp = raw.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*raw.columns), F.lit(1_000_003)))).first()
    root = work_path(spark, data_dir, "upsert_parts", f"batches={n_batches}", f"input={fp[0]}-{fp[1]}")
    for i, batch in enumerate(upsert.arrival_batches(raw, n_batches)):
        upsert.upsert_batch(batch, root, i)
    return upsert.read_upserted(spark, root)
