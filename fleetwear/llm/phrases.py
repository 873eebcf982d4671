"""Fixed phrases of a corpus: words that stand together far more often than apart.

Phrases are counted level by level, from single words to the longest. In each task, words get ids by falling frequency, so
that the pairs of frequent words lie close together in the plane of all pairs. The plane is cut into square tiles. A tile
with many occurrences is counted by direct address, one counter per cell; the occurrences in all others are sorted and
counted as coordinates. Frequent pairs are ranked anew and paired with the word that follows, which counts phrases of three
words, and so on. Spark adds up the tasks' counts.

A phrase can only be frequent if its first and its last words are. Each level therefore skips places whose shorter phrases
are not, by a bitmap of fixed size: two phrases may share a bit, which costs a little work and never a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.llm.bitmaps import bitmap, found
from fleetwear.llm.staging import stage

SIDE = 1024  # words along a tile
DENSE = 16  # cells per occurrence up to which a tile is counted by direct address
TEXT = 12_000_000  # bytes of text counted at once
SALTS = 256
BREAK = b"\xff"  # no byte of any text
#: Lower case for A-Z, spaces for white space within a piece, and breaks between pieces.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
COUNTS = "lang string, phrase string, f long"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tally(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs as sorted codes ``left * width + right``, and how often each occurs."""
    if not len(left):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    across = -(-width // SIDE)
    tile = left // SIDE * across + right // SIDE
    tiles, sizes = np.unique(tile, return_counts=True)
    codes, counts, sparse = [], [], np.ones(len(left), bool)
    for t in tiles[sizes * DENSE >= SIDE * SIDE]:
        own = np.flatnonzero(tile == t)
        sparse[own] = False
        cells = np.bincount(left[own] % SIDE * SIDE + right[own] % SIDE, minlength=SIDE * SIDE)
        used = np.flatnonzero(cells)
        codes.append((t // across * SIDE + used // SIDE) * width + t % across * SIDE + used % SIDE)
        counts.append(cells[used])
    found = np.unique(left[sparse] * width + right[sparse], return_counts=True)
    codes, counts = np.concatenate([*codes, found[0]]), np.concatenate([*counts, found[1]])
    order = codes.argsort()
    return codes[order], counts[order]


def _ranked(counts: np.ndarray) -> np.ndarray:
    """The rank of each entry by falling count."""
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return rank


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those of all words but the last and that of the last."""
    x = (first ^ (first >> np.uint64(29))) * _STEP + last
    return (x ^ (x >> np.uint64(32))) * _STEP


def count_phrases(texts: list[bytes], length: int, frequent: list[np.ndarray]) -> tuple[list[str], np.ndarray]:
    """Phrases of ``length`` words within pieces of ``texts`` and their counts.

    ``frequent`` has a bitmap of frequent phrases for each smaller length. Places where a shorter phrase is not frequent
    are left out.
    """
    split = (BREAK + b" ").join(texts).translate(PLAIN).replace(BREAK, b" " + BREAK + b" ").split()
    own, words = pd.factorize(np.array([BREAK, *split], object))
    counts = np.bincount(own)
    counts[0] = 0  # breaks come last
    rank = _ranked(counts)
    spelt = words = words[np.argsort(rank)]
    ids, width = rank[own[1:]], len(words)
    if length == 1:
        return [w.decode() for w in words[:-1]], -np.sort(-counts)[:-1]
    of_phrase = of_word = pd.util.hash_array(words, categorize=False)
    at = np.flatnonzero(ids < width - 1)
    phrase = ids[at]
    for size in range(2, length + 1):
        good = found(frequent[size - 2], of_phrase)[phrase]
        at, phrase = at[good], phrase[good]  # where a frequent phrase of one word less starts
        starts = np.zeros(len(ids) + 1, bool)
        starts[at] = True
        both = starts[at + 1]
        at, head, tail = at[both], phrase[both], ids[at[both] + size - 1]
        codes, counts = tally(head, tail, width)
        heads, tails = codes // width, codes % width
        if size == length:
            return [f"{a.decode()} {b.decode()}" for a, b in zip(spelt[heads], words[tails])], counts
        rank = _ranked(counts)
        phrase = rank[np.searchsorted(codes, head * width + tail)]
        order = np.argsort(rank)
        heads, tails = heads[order], tails[order]
        of_phrase = _joined(of_phrase[heads], of_word[tails])
        spelt = np.fromiter((a + b" " + b for a, b in zip(spelt[heads], words[tails])), object, len(order))
    raise ValueError("a phrase has at least one word")


def _counts(docs: DataFrame, length: int, frequent: list[np.ndarray]) -> DataFrame:
    """How often each phrase (lang, phrase, f) of ``length`` words occurs in ``docs`` (lang, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def flush() -> Iterator[pd.DataFrame]:
            for lang, texts in held.items():
                phrases, counts = count_phrases(texts, length, shared.value)
                yield pd.DataFrame({"lang": [lang] * len(phrases), "phrase": phrases, "f": counts.astype(np.int64)}, dtype=object)

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held.setdefault(lang, []).append(text.encode())
                size += len(text)
                if size >= TEXT:
                    yield from flush()
                    held, size = {}, 0
        yield from flush()

    return docs.mapInPandas(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each phrase, all of them with the same number of words."""
    for batch in batches:
        words = [pd.util.hash_array(np.array(w, object), categorize=False) for w in zip(*(p.split(" ") for p in batch["phrase"]))]
        if words:
            yield pd.DataFrame({"hash": reduce(_joined, words).view(np.int64)})


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, inside: float = 0.8) -> DataFrame:
    """The best phrases of each language in documents (text, lang).

    Texts are compared with A-Z in lower case and cut into pieces at ``.,;:!?`` and line breaks. A phrase is 2 to
    ``longest`` words of one piece that occur ``least`` times or more. Cut in two, its parts occur l and r times and the
    whole a times; it scores 2,000,000 a / (l + r), rounded down, at the cut where that is lowest (ties: the shortest first
    part). A phrase is left out if a longer one that holds it occurs at least ``inside`` times as often.

    One row per language and rank up to ``top``: lang, rank, phrase, a, l, r, n (words in the language) and score. Equal
    scores rank by a, then by phrase in byte order. A null language counts as ``und``, a null text as empty; repeated rows
    count each time; other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    levels, frequent = [], []
    for length in range(1, longest + 1):
        counts = _counts(texts, length, frequent)
        if length == 1:
            counts = stage(counts, "words")
            totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
        levels.append(stage(counts.filter(F.col("f") >= least), "phrases"))
        if length < longest:
            frequent.append(bitmap(levels[-1].select("phrase").mapInPandas(_hashes, "hash long")))
    known = reduce(DataFrame.unionByName, levels)
    long = reduce(DataFrame.unionByName, levels[1:]).select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    part = "array_join(slice(w, {}, {}), ' ')".format
    cuts = long.withColumn("k", F.explode(F.expr("sequence(1, size(w) - 1)"))).select(
        "lang", "phrase", "a", "k", F.expr(part(1, "k")).alias("first"), F.expr(part("k + 1", "size(w)")).alias("rest"))
    wide = "CAST({} AS DECIMAL(20, 0))".format  # products may pass 64 bits
    scored = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).withColumn(
        "score", F.expr(f"CAST(2000000 AS DECIMAL(10, 0)) * {wide('a')} div ({wide('l')} + {wide('r')})"))
    best = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = """flatten(transform(sequence(2, size(w) - 1), n -> transform(sequence(1, size(w) - n + 1),
               i -> array_join(slice(w, i, n), ' '))))"""
    holders = long.filter("size(w) > 2").select("lang", F.explode(F.expr(spans)).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    share = f"100 * {wide('longer')} >= {round(100 * inside)} * {wide('a')}"
    alone = best.join(holders, ["lang", "phrase"], "left").filter(F.expr(f"NOT coalesce({share}, false)")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # First the best of each part of a language, so that no task ranks all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.expr(f"pmod(xxhash64(phrase), {SALTS})")], ["lang"]):
        alone = alone.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).filter(
            F.col("rank") <= top)
    return alone.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
