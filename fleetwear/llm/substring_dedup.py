"""Removal of passages that occur more than once in a corpus, found by comparing suffixes that start with the same phrase.

A window is a fixed number of consecutive words. Each window is filed under the suffix that starts at its anchor, the
phrase in it with the smallest hash; equal windows have equal anchors, and the ten to thirty windows around one anchor
travel together as one segment. The suffixes are split by prefix:

1. Anchors that occur once cannot hold a repeat and are dropped, before any text moves.
2. Other suffixes are grouped by their first PHRASE words, and the groups are dealt into memory-sized bins. In each bin the
   suffixes are ranked by prefix doubling, up to the length of a window: two windows have the same rank, or node, if they
   are equal, and a node with several leaves is a repeat. No whole suffix tree is built.
3. A prefix that too many different segments share is extended to the full window; such a node only needs counting.

Equal segments are one leaf with a count, so a passage copied a million times costs no more than one copied twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.staging import id_for_python, id_from_python, stage

PHRASE = 8  # words of an anchor
BIN = 20_000  # segments whose subtrees are built together
BUSY = 2_000  # segments under one anchor from which its windows are counted one by one
SEGMENTS = "k1 long, k2 long, start int, windows int, anchor long, digest long"
_STEP, _BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Hashes of any run of a text's words, from running sums."""

    powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, words: list[bytes]):
        n = len(words)
        if len(self.powers[0]) <= n:
            _Hashes.powers = [np.cumprod(np.append(np.ones(1, np.uint64), np.full(2 * n, c))) for c in (_STEP, _BACK)]
        own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * self.powers[0][:n])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.powers[1][start])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _cut(window: int):
    """Segments of each text: first window, number of windows, anchor and content hash."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k1, k2, text in zip(batch["k1"], batch["k2"], batch["text"]):
                words = _words(text)
                if len(words) < window:
                    continue
                hashes, at = _Hashes(words), np.arange(len(words) - PHRASE + 1)
                phrases = hashes.of(at, at + PHRASE)
                inside = np.lib.stride_tricks.sliding_window_view(phrases, window - PHRASE + 1)
                anchor = inside.argmin(axis=1) + at[:len(inside)]
                start = np.flatnonzero(np.diff(anchor, prepend=-1))
                count = np.diff(start, append=len(anchor))
                out.append(np.stack([np.full(len(start), k1), np.full(len(start), k2), start, count,
                                     phrases[anchor[start]].view(np.int64),
                                     hashes.of(start, start + count + window - 1).view(np.int64)]))
            if out:
                yield pd.DataFrame(np.concatenate(out, axis=1).T, columns=[c.split()[0] for c in SEGMENTS.split(", ")])

    return cut


def _fetch(window: int):
    """The words of the wanted segments of each text; of busy anchors, a pair of hashes per window instead."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                words, hashes = _words(text), None
                for s in wanted:
                    start, end = s["start"], s["start"] + s["windows"] + window - 1
                    content, nodes = b" ".join(words[start:end]).decode(), None
                    if s["busy"]:
                        hashes = hashes or _Hashes(words)
                        at = np.arange(start, start + s["windows"])
                        half = window // 2
                        nodes = np.stack([hashes.of(at, at + window), hashes.of(at, at + half)], axis=1).view(np.int64)
                        content, nodes = None, [dict(w1=a, w2=b) for a, b in nodes.tolist()]
                    rows.append((s["anchor"], s["digest"], s["copies"], content, nodes))
            yield pd.DataFrame(rows, columns=["anchor", "digest", "copies", "content", "nodes"])

    return fetch


def _subtrees(window: int):
    """For one bin of segments: which of each segment's windows end in a node with several leaves, as bits."""

    def repeats(part: pd.DataFrame) -> pd.DataFrame:
        words = [c.split(" ") for c in part["content"]]
        sizes = np.array([len(w) for w in words])
        rank = pd.factorize(np.array([x for w in words for x in w], object))[0].astype(np.int64)
        depth = 1
        while depth < window:  # rank[i]: the node that the suffix at i reaches at this depth
            step = min(depth, window - depth)
            further = np.concatenate([rank[step:], np.full(step, -1)]) + 1
            rank = np.unique(rank * (further.max() + 1) + further, return_inverse=True)[1]
            depth += step
        windows = sizes - window + 1
        owner = np.repeat(np.arange(len(sizes)), windows)
        bit = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        node = rank[(np.cumsum(sizes) - sizes)[owner] + bit]
        leaves = np.bincount(node, weights=part["copies"].to_numpy()[owner])
        bits = np.zeros(len(sizes), np.int64)
        np.bitwise_or.at(bits, owner, (leaves[node] > 1).astype(np.int64) << bit)
        return pd.DataFrame({"anchor": part["anchor"], "digest": part["digest"], "bits": bits})

    return repeats


def _remove(window: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(batch["doc_id"], batch["text"], batch["marks"]):
                words = _words(text)
                edge = np.zeros(len(words) + 1, np.int64)
                for m in marks if marks is not None else ():
                    at = m["start"] + np.flatnonzero(m["bits"] >> np.arange(window) & 1)
                    edge[at] += 1
                    edge[at + window] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else b" ".join(words)
                rows.append((doc_id, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return remove


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Removes every word covered by a window of ``window`` words that also starts anywhere else in the corpus.

    Takes documents (doc_id, text); words lie between ASCII white space. One row per document: doc_id, n_words,
    n_removed, kept_sha256 and kept, the words left, joined by one space. Windows are judged on the input. A null text has
    no words; repeated rows repeat each other; other columns are ignored. ``window`` may be 16 to 70 words.
    """
    if not 2 * PHRASE <= window <= 62 + PHRASE:
        raise ValueError("window must be 16 to 70 words")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(id_for_python(), text.alias("text")).withColumns(
        {"k1": F.xxhash64("text"), "k2": F.crc32("text")})
    segments = stage(keyed.select("k1", "k2", "text").mapInPandas(_cut(window), SEGMENTS), "segments")
    shared = stage(segments.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")).filter("n > 1").drop("n"), "anchors")
    alive = stage(segments.join(shared, "anchor"), "alive")

    one = F.min(F.struct("k1", "k2", "start", "windows")).alias("one")
    leaves = stage(alive.filter("mixed").groupBy("anchor", "digest").agg(F.count("*").alias("copies"), one), "leaves")
    busy = stage(leaves.groupBy("anchor").count().filter(F.col("count") > BUSY).select("anchor", F.lit(True).alias("busy")), "busy")
    wanted = leaves.join(busy, "anchor", "left").select("one.*", "anchor", "digest", "copies", F.coalesce("busy", F.lit(False)).alias("busy"))
    by_text = stage(wanted.groupBy("k1", "k2").agg(F.collect_list(
        F.struct("start", "windows", "anchor", "digest", "copies", "busy")).alias("wanted")), "wanted")
    found = keyed.select("k1", "k2", "text").join(by_text, ["k1", "k2"]).select("text", "wanted").mapInPandas(
        _fetch(window), "anchor long, digest long, copies long, content string, nodes array<struct<w1: long, w2: long>>")
    # Equal texts all bring the same segments.
    fetched = stage(found.dropDuplicates(["anchor", "digest"]), "fetched")

    bins = 1 + leaves.count() // BIN
    trees = fetched.filter("content IS NOT NULL").withColumn("bin", F.expr(f"pmod(xxhash64(anchor), {bins})")).groupBy(
        "bin").applyInPandas(_subtrees(window), "anchor long, digest long, bits long")
    nodes = fetched.filter("nodes IS NOT NULL").select("anchor", "digest", "copies", F.posexplode("nodes").alias("bit", "w"))
    repeated = stage(nodes.groupBy("w").agg(F.sum("copies").alias("n")).filter("n > 1").select("w"), "nodes")
    counted = nodes.join(repeated, "w").groupBy("anchor", "digest").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    judged = stage(trees.union(counted).filter("bits != 0"), "judged")

    whole = F.expr("shiftleft(1L, windows) - 1")  # a segment found in several places as it is repeats in full
    marks = alive.join(judged, ["anchor", "digest"], "left").withColumn(
        "bits", F.when(F.col("mixed"), F.col("bits")).otherwise(whole)).filter("bits IS NOT NULL")
    by_text = stage(marks.groupBy("k1", "k2", "start").agg(F.bit_or("bits").alias("bits")).groupBy("k1", "k2").agg(
        F.collect_list(F.struct("start", "bits")).alias("marks")), "marks")
    return keyed.join(by_text, ["k1", "k2"], "left").select("doc_id", "text", "marks").mapInPandas(
        _remove(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string").withColumn(
        "doc_id", id_from_python())
