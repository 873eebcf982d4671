"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles that differ in a few bits.

Pairs are found by anchor points. Each half of a fingerprint is compared on 31 bits, whose anchors are the words of
the perfect Hamming code: every 31-bit value lies within one bit of exactly one anchor, its home. Two fingerprints
that differ in at most three bits differ in at most one in some half, so the home of one is within two bits of the
other there. Every fingerprint is therefore filed under its home and copied to the anchors within two bits (at most
16 per half); comparing homes with copies anchor by anchor finds every close pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.components import components
from fleetwear.llm.staging import stage

CHECKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)]  # of the 31-bit Hamming code
BLOCK = 1 << 16
SPREAD = 20_000  # fingerprints copied to their anchors by one task


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint: each bit has the value it has in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends, digest = ends.tolist()[min(shingle, len(words)) - 1:], xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column; 0 for a text without words, which links like any other value."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("string"))


def _anchors(half: str) -> tuple[str, str]:
    """SQL for the home anchor of a 31-bit value, and for all anchors within two bits of it."""
    syndrome = " + ".join(f"(bit_count({half} & {m}L) & 1) * {1 << j}" for j, m in enumerate(CHECKS))
    flip = "shiftleft(1L, {} - 1)".format
    home = f"if(s = 0, {half}, {half} ^ {flip('s')})"
    pairs = f"transform(filter(sequence(1, 31), p -> s != 0 AND p < (p ^ s)), p -> {half} ^ {flip('p')} ^ {flip('(p ^ s)')})"
    return syndrome, f"struct({home} AS home, concat(array({home}), {pairs}) AS near)"


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b), in no order, of the distinct fingerprints in ``prints`` (print) that differ in 1 to ``distance`` bits."""
    if not 0 <= distance <= 3:
        raise ValueError("the anchors find all pairs up to a distance of 3 bits")
    half = F.explode(F.expr("array(struct(0 AS side, print & 2147483647L AS bits), "
                            "struct(1 AS side, shiftrightunsigned(print, 32) & 2147483647L AS bits))"))
    # A fingerprint takes 8 bytes but becomes over 30 rows, so a file's worth of them is too much for one task.
    prints = prints.repartition(1 + prints.count() // SPREAD, "print")
    syndrome, anchors = _anchors("bits")
    filed = prints.select("print", half.alias("h")).select("print", "h.side", "h.bits").withColumn(
        "s", F.expr(syndrome)).select("print", "side", F.expr(anchors).alias("at"))
    homes = filed.select(F.col("print").alias("a"), "side", F.col("at.home").alias("anchor"))
    copies = filed.select(F.col("print").alias("b"), "side", F.explode("at.near").alias("anchor"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes the copies to be as small as the file that they come from and would send them all to every executor.
    return homes.join(copies.hint("merge"), ["side", "anchor"]).filter(apart.between(1, distance)).select("a", "b")


def _groups(printed: DataFrame, distance: int, order: str) -> DataFrame:
    """For each distinct fingerprint in ``printed``, the least ``order`` value of its component (nulls last)."""
    own = stage(printed.groupBy("print").agg(F.min(order).alias("least")), "prints")
    linked = components(links(own.select("print"), distance)).withColumnRenamed("node", "print")
    # Both sides of these joins have a row per fingerprint and grow with the documents: merged, they never pass through the driver.
    whole = own.join(linked.hint("merge"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = whole.groupBy("component").agg(F.min("least").alias("least"))
    return stage(whole.select("print", "component").join(least.hint("merge"), "component").select("print", "least"), "groups")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups of documents (doc_id, text) linked by fingerprints at most ``distance`` bits apart.

    One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable.
    Texts are compared by their words with A-Z in lower case. Null and empty texts have fingerprint 0; null ids
    name a group only where it has no other; repeated rows all appear; other columns are ignored.
    """
    printed = stage(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle).alias("print")), "docs")
    return printed.join(_groups(printed, distance, "doc_id").hint("merge"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each such group, with all columns of ``docs``; one of repeated rows."""
    rows = stage(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), fingerprint(
        F.col("text"), shingle).alias("print"), F.monotonically_increasing_id().alias("row")), "rows")
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").cast("long").alias("id"), "row")
    groups = _groups(rows.select("print", order.alias("order")), distance, "order")
    return rows.join(groups.select(F.col("least.row").alias("row")).distinct(), "row", "left_semi").select("doc.*")
