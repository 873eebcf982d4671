"""Best-fit packing of tokenised documents into training sequences under several capacities.

Pieces of equal length are interchangeable, so the packing is decided on the histogram of lengths, which never
has more rows than a sequence has tokens. Vector best-fit runs on whole groups of equal bins: the longest
pieces first, each into the bins whose remaining capacities (tokens, documents, attention cost) leave the
smallest weighted norm. The plan comes back as slots ("pieces 0 to 9,999 of length 310 go to sequences 52,000 on,
two in each"), and Spark numbers the pieces of each length and looks up their slots.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.llm.encoder import encoder
from fleetwear.llm.staging import in_slices, stage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_TYPES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
SLOTS = "length long, first long, last long, sequence long, each long, place long"
CELL = 1000  # pieces numbered together by one window


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of each document: its ids, then ``end_id``, cut from the end so that only the first is short."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in in_slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES.values())], list(PIECE_TYPES))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit_slots(counts: dict[int, int], capacity: int, max_documents: int | None = None,
                   max_cost: int | None = None, weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> list[tuple]:
    """Slots (length, first, last, sequence, each, place) for ``counts`` pieces of each length.

    Pieces number ``first`` to ``last`` of a length go to sequences from ``sequence`` on, ``each`` per sequence,
    one behind the other from token ``place``. A piece costs its squared length in attention; a capacity of None
    is as large as a full sequence can need. A single piece above ``max_cost`` is an error.
    """
    caps = np.array([capacity, max_documents or capacity, max_cost or capacity**2], np.int64)
    scale = np.asarray(weights) / caps
    left = np.empty((0, 3), np.int64)  # remaining capacities of each group of equal bins
    group = np.empty((0, 2), np.int64)  # first sequence and number of bins
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length**2], np.int64)
        if (need > caps).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacities")
        done, total = 0, counts[length]
        while done < total:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                at = fits[np.argmin((((left[fits] - need) * scale) ** 2).sum(axis=1))]
            else:
                most = int((caps // need).min())
                at, bins = len(left), -(-(total - done) // most)
                left, group = np.vstack([left, caps]), np.vstack([group, [opened, bins]])
                opened += bins
            each = int((left[at] // need).min())
            first, bins = map(int, group[at])
            place = capacity - int(left[at][0])
            full, rest = min(bins, (total - done) // each), 0
            if full < bins:
                rest = min(each, total - done - full * each)
            put = full * each + rest
            slots.append((length, done, done + put - 1, first, each, place))
            done += put
            after = [(left[at] - each * need, first, full), (left[at] - rest * need, first + full, int(rest > 0)),
                     (left[at], first + full + int(rest > 0), bins - full - int(rest > 0))]
            keep = [(a, b, c) for a, b, c in after if c and a[0] > 0 and a[1] > 0]
            left = np.vstack([np.delete(left, at, axis=0), *[a for a, _, _ in keep]])
            group = np.vstack([np.delete(group, at, axis=0), *[[b, c] for _, b, c in keep]])
    return slots


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, max_documents: int | None = None,
         max_cost: int | None = None) -> DataFrame:
    """Packs documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset, its place there. A null or
    empty text is one piece holding only ``end_id``. Rows that share a doc_id are packed separately; other columns
    are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    cut = stage(pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most `capacity` rows
    slots = spark.createDataFrame(best_fit_slots(counts, capacity, max_documents, max_cost), SLOTS)
    cells = spark.createDataFrame([(n, 1 + c // CELL) for n, c in counts.items()], "length long, cells long")
    dealt = cut.join(F.broadcast(cells), "length").withColumn(
        "cell", F.expr("pmod(xxhash64(doc_id, piece, ids_crc32), cells)")).drop("cells")
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "cell").count().select(
        "length", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("n", F.row_number().over(inside) - 1).join(bases, ["length", "cell"]).withColumn(
        "n", F.col("n") + F.col("base"))
    s = F.broadcast(slots.withColumnRenamed("length", "of_length"))
    k = F.col("n") - F.col("first")
    return numbered.join(s, (F.col("length") == F.col("of_length")) & F.col("n").between(F.col("first"), F.col("last"))
                         ).select("doc_id", "piece", "start", "length", "ids_crc32",
                                  (F.col("sequence") + F.floor(k / F.col("each"))).alias("sequence_id"),
                                  (F.col("place") + k % F.col("each") * F.col("length")).alias("offset"))
