"""Exact de-duplication by sorting contents.

Sampled splitters deal the texts into ranges, each range is sorted externally, and equal texts end up next to each
other, where neighbours are compared in full. Splitters hold only a text's first characters, its hash and the
document's id: they stay small however long the texts are, and a text shared by many documents is cut by id into
several ranges. Such a group is put together again from one row per range border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.staging import id_for_python, id_from_python, stage

LEAD = 24
RUN = "run_keep_id long, run_size long, run_sha256 string, run_first boolean, run_at long, run_border boolean"


def _sorted(docs: DataFrame, keep_largest: bool, *columns: Column) -> DataFrame:
    """``run_text`` (null as empty), ``run_id`` and ``columns``, equal texts adjacent and their preferred id first."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = F.col("run_id").desc() if keep_largest else F.nullif("run_id", F.lit(-(1 << 63))).asc_nulls_last()
    keyed = docs.select(*columns, text.alias("run_text"), id_for_python().alias("run_id"),
                        F.substring(text, 1, LEAD).alias("run_lead"), F.xxhash64(text).alias("run_hash"))
    return keyed.repartitionByRange("run_lead", "run_hash", order).sortWithinPartitions(
        "run_lead", "run_hash", "run_text", order).drop("run_lead", "run_hash")


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the positions where a text differs from the one before it."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch["run_text"]
        new = np.ones(len(text), bool)
        new[0] = last is None or last != text[0].as_py()
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        last = text[-1].as_py()
        yield batch, np.flatnonzero(new)


def _sha256(text: pa.Array, at: np.ndarray) -> list[str]:
    return [hashlib.sha256(t.encode()).hexdigest() for t in text.take(pa.array(at)).to_pylist()]


def _label_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One narrow row per document with the size and kept id of its run; ids of one run are held, never its texts."""
    start, count = TaskContext.get().partitionId() << 33, 0

    def rows(ids: np.ndarray, sizes: np.ndarray, digests: list[str], last: bool) -> pa.RecordBatch:
        nonlocal count
        run = np.repeat(np.arange(len(sizes)), sizes)
        first = np.cumsum(sizes) - sizes
        head = np.zeros(len(ids), bool)
        head[first] = True
        border = (run + count == 0) | last
        out = [ids, ids[first][run], sizes[run], pa.array(digests).take(pa.array(run)), head, start + count + run, border]
        count += len(sizes)
        return pa.record_batch([pa.array(c) for c in out], names=["doc_id", *(c.split()[0] for c in RUN.split(", "))])

    held, digest = [], None
    for batch, heads in _heads(batches):
        ids = batch["run_id"].to_numpy()
        held.append(ids[:heads[0]] if len(heads) else ids)
        if not len(heads):
            continue
        if digest:
            run = np.concatenate(held)
            yield rows(run, np.array([len(run)]), digest, False)
        digests = _sha256(batch["run_text"], heads)
        if len(heads) > 1:
            yield rows(ids[heads[0]:heads[-1]], np.diff(heads), digests[:-1], False)
        held, digest = [ids[heads[-1]:]], digests[-1:]
    if digest:
        run = np.concatenate(held)
        yield rows(run, np.array([len(run)]), digest, True)


def exact_groups(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Groups of documents (doc_id, text) with identical texts.

    One row per document: doc_id, keep_id (the smallest or largest id of its group), group_size, kept and
    text_sha256. A null text counts as empty; a null id is kept only where a group has no other; of repeated rows
    with the kept id one is marked kept. Other columns are ignored; an empty table gives no rows.
    """
    runs = stage(_sorted(docs, keep_largest).select("run_id", "run_text").mapInArrow(
        _label_rows, f"doc_id long, {RUN}"), "runs")
    # At most two runs of a range touch its borders, so this table has no more rows than twice the ranges.
    cut = runs.filter("run_border AND run_first").groupBy("run_sha256").agg(
        F.min("run_at").alias("first_at"), F.min_by("run_keep_id", "run_at").alias("first_id"),
        F.sum("run_size").alias("size"))
    joined = runs.join(F.broadcast(cut.withColumn("run_border", F.lit(True))), ["run_sha256", "run_border"], "left")
    return joined.select(
        id_from_python(), F.nullif(F.coalesce("first_id", "run_keep_id"), F.lit(-(1 << 63))).alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        (F.col("run_first") & (F.coalesce("first_at", "run_at") == F.col("run_at"))).alias("kept"),
        F.col("run_sha256").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """The kept document of every group of identical texts, with all columns of ``docs`` (same rules as above)."""

    def first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, count = TaskContext.get().partitionId() << 33, 0
        for batch, heads in _heads(batches):
            if len(heads):
                out = batch.take(pa.array(heads)).drop_columns(["run_text", "run_id"])
                yield out.append_column("run_at", pa.array(start + count + np.arange(len(heads))))
                count += len(heads)

    ordered = _sorted(docs, keep_largest, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    out = ordered.drop("run_text", "run_id").withColumn("run_at", F.lit(0).cast("long")).schema
    firsts = stage(ordered.mapInArrow(first_rows, out), "firsts")
    digest = F.sha2(F.coalesce(F.col("doc.text").cast("string"), F.lit("")), 256)
    ranges = firsts.groupBy(F.shiftright("run_at", 33)).agg(F.min("run_at").alias("a"), F.max("run_at").alias("b"))
    borders = ranges.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("run_at"))
    # Only a range's first and last text can continue elsewhere: two rows per range, small enough to broadcast.
    again = firsts.join(F.broadcast(borders), "run_at").select("run_at", digest.alias("d")).groupBy("d").agg(
        F.min("run_at").alias("first_at"), F.collect_list("run_at").alias("all")).select(
        F.explode(F.array_except("all", F.array("first_at"))).alias("run_at"))
    return firsts.join(F.broadcast(again), "run_at", "left_anti").select("doc.*")
