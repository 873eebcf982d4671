"""Spelling variants: words one letter apart, found in an index of grams of variable length.

A gram is a run of letters of a word whose ends are marked. The dictionary keeps grams short where they are rare: a gram
that more than LIST words share is not listed but extended by a letter. This breaks a word into rare grams, and each gram's
list is short.

An inserted, deleted or replaced letter affects only the grams that span its place. Of a word's grams, the one that ends
first and the one that begins last are looked up: unless the place lies in both, one of the two is still whole in the other
word, together with all letters on its far side. Where a place does lie in both, the word without the letter there is looked
up instead. All words one letter away therefore share a list, and each pair in a list is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.bitmaps import bitmap, found
from fleetwear.llm.staging import stage

RUN = re.compile("[A-Za-zÀ-ÿ]+")
TEXT = 8_000_000  # characters whose words are counted together
LIST = 16  # words that may share a gram
GRAMS = range(4, 11)  # letters of a gram, marks included
CELLS = 2_000_000  # letters of words handled at once
TOGETHER = 20_000_000  # grams counted together
STEPS = 5  # doublings that follow forms to the last: at most 18 in a row, each 10 times as frequent as the one before
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """Words (word, n) of documents (text) with how often each occurs: runs of Latin letters (U+00C0 to U+00FF included) of
    ``shortest`` letters or more, with A-Z in lower case. Null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        size = 0
        for batch in batches:
            for text in batch["text"]:
                if text:
                    seen.update(RUN.findall(text.encode().lower().decode()))
                    size += len(text)
                if size >= TEXT:
                    yield frame(seen)
                    seen, size = Counter(), 0
        yield frame(seen)

    def frame(seen: Counter[str]) -> pd.DataFrame:
        kept = [x for x in seen.items() if len(x[0]) >= shortest]
        return pd.DataFrame(kept, columns=["word", "n"], dtype=object)

    return docs.select(F.col("text").cast("string")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


class _Sums:
    """Hashes of any run of letters in many marked words of one length, from running sums: a row per word."""

    def __init__(self, words: list[str]):
        self.letters = letters = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
        self.length = letters.shape[1]
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.length, _BASE)))
        self.sums = np.zeros((len(words), self.length + 1), np.uint64)
        for k in range(self.length):
            self.sums[:, k + 1] = self.sums[:, k] * _BASE + letters[:, k]

    def of(self, start: np.ndarray | slice | int, end: np.ndarray | slice | int, size: np.ndarray | int) -> np.ndarray:
        return _mixed(self.sums[:, end] - self.sums[:, start] * self.powers[size])


def _by_length(words: pd.Series) -> Iterator[np.ndarray]:
    """Positions of words of equal length, at most CELLS letters together."""
    for length, group in words.groupby(words.str.len()):
        step = max(1, CELLS // (length + 2))
        for at in range(0, len(group), step):
            yield group.index.to_numpy()[at:at + step]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts, size = [], 0

    def counted() -> pd.DataFrame:
        hashes, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pd.DataFrame({"hash": hashes.view(np.int64), "n": counts})

    for batch in batches:
        for at in _by_length(batch["word"]):
            sums = _Sums(batch["word"].iloc[at].tolist())
            parts += [sums.of(slice(0, -q), slice(q, None), q).ravel() for q in GRAMS if q <= sums.length]
            size += len(at) * sums.length * len(GRAMS)
            if size >= TOGETHER:
                yield counted()
                parts, size = [], 0
    if parts:
        yield counted()


def _keys(words: list[str], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that each of ``words``, all of one length, is filed under, as hashes, and the word's position."""
    sums = _Sums(words)
    size, rows = sums.length, np.arange(len(words))
    first = np.full(len(words), size + 1)  # end of the gram that ends first
    last = np.full(len(words), -1)  # start of the gram that begins last
    for q in GRAMS:
        if q <= size:
            rare = ~found(frequent, sums.of(slice(0, -q), slice(q, None), q))
            some = rare.any(axis=1)
            first = np.where(some, np.minimum(first, rare.argmax(axis=1) + q), first)
            last = np.where(some, np.maximum(last, size - q - rare[:, ::-1].argmax(axis=1)), last)
    before, whole = sums.sums, sums.sums[:, -1:]
    place = np.arange(size + 1)
    after = whole - before * sums.powers[::-1]  # letters from each place on
    left, right = rows[first <= size], rows[last >= 0]
    keys = [_mixed(before[left, first[left]]) + np.uint64(1), _mixed(after[right, last[right]]) + np.uint64(2)]
    owners = [left, right]
    first, last = first[:, None], last[:, None]
    # The word without the letter at each open place, once for a run of equal letters, and the word itself if it has a gap
    # where a letter may be put in.
    open_ = (place > 0) & (place < size - 1) & (place >= last) & (place < first)
    again = np.zeros_like(open_)
    again[:, 1:-1] = open_[:, :-2] & (sums.letters[:, 1:] == sums.letters[:, :-1])
    row, at = np.nonzero(open_ & ~again)
    whole_row = rows[((place > 0) & (place < size) & (place > last) & (place < first)).any(axis=1)]
    keys += [_mixed(before[row, at] * sums.powers[size - 1 - at] + after[row, at + 1]), _mixed(whole[whole_row, 0])]
    owners += [row, whole_row]
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def _file(frequent: Broadcast):
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in _by_length(batch["word"]):
                part = batch.iloc[at]
                keys, owners = _keys(part["word"].tolist(), frequent.value)
                yield part.iloc[owners].assign(key=keys)

    return file


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n) of the distinct words in ``counts`` (word, n) that are one inserted, deleted or replaced
    letter apart, each in both orders and once or more."""
    grams = counts.select("word").mapInPandas(_count_grams, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = counts.sparkSession.sparkContext.broadcast(bitmap(grams.filter(F.col("n") > LIST)))
    filed = stage(counts.select("word", "n").mapInPandas(_file(frequent), "word string, n long, key long"), "filed")
    other = filed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    alike = "abs(length(word) - length(near)) <= 1 AND levenshtein(word, near, 1) = 1"
    return filed.join(other, "key").filter(alike).select("word", "n", "near", "near_n")


def variants(counts: DataFrame, factor: int = 10) -> DataFrame:
    """The usual form of each word in ``counts`` (word, n).

    A word's form is the most frequent word one letter away (ties: the first by code points), if that occurs at least
    ``factor`` times as often. One row per word: word, form, root (the last form that forms lead to, or the word itself), n,
    n_near (words one letter away) and form_n. A word in several rows has the sum of their n; null words are left out; an
    empty table gives no rows.
    """
    if factor < 10:
        raise ValueError("forms are followed for factors from 10 on")
    own = stage(counts.filter("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "words")
    pairs = near_words(own).distinct()
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = stage(pairs.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(F.col("best.form_n") >= factor * F.col("n"), F.col("best")).alias("best")).select(
        "word", "n_near", "best.form", "best.form_n"), "near")
    roots = near.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(STEPS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return own.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
