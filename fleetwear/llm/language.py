"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a bounded sample of labelled text. A text is parsed
greedily into the longest phrases that occur in the sample; the language that needs the fewest phrases, normalised
by sample size, wins. The automata are dense tables, and a task parses thousands of text blocks side by side.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
GAP, OTHER = 0, 1  # codes of anything but letters, and of letters outside the alphabet
BLOCK = 2048  # characters; parsing starts anew at each block
ROUND = 4_000_000  # characters parsed side by side


@dataclass
class LanguageModel:
    """languages; code of each code point; transitions (next state, or ~restart state where a phrase ends)."""

    languages: list[str]
    codes: np.ndarray
    width: int
    moves: np.ndarray
    roots: np.ndarray
    costs: np.ndarray

    def _encode(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
        gap = codes == GAP
        return codes[~(gap & np.concatenate([[True], gap[:-1]]))]

    def _phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each language needs for each encoded text."""
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // BLOCK) for t in texts])
        blocks = [t[a:a + BLOCK] for t in texts for a in range(0, len(t), BLOCK)]
        sizes = np.array([len(b) for b in blocks])
        order = np.argsort(-sizes, kind="stable")
        grid = np.zeros((len(blocks), sizes.max()), np.uint8)
        for row, k in enumerate(order):
            grid[row, :sizes[k]] = blocks[k]
        grid = np.ascontiguousarray(grid.T)
        active = np.searchsorted(-sizes[order], -np.arange(1, len(grid) + 1), side="right")
        state = np.repeat(self.roots[:, None], len(blocks), axis=1)
        ended = np.ones_like(state)
        for row, n in zip(grid, active):
            move = self.moves[state[:, :n] + row[:n]]
            miss = move >> 31
            state[:, :n] = move ^ miss
            ended[:, :n] -= miss
        out = np.zeros((len(texts), len(self.roots)))
        np.add.at(out, owner[order], ended.T)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text: how much fewer phrases the winner needs than the runner-up (0 to 1)."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        held, size = [], 0
        for k, text in enumerate(texts):
            codes = self._encode(text or "")
            if codes.any():
                held.append((k, codes))
                size += len(codes)
            if held and (size >= ROUND or k == len(texts) - 1):
                self._decide(held, names, scores)
                held, size = [], 0
        if held:
            self._decide(held, names, scores)
        return names, scores

    def _decide(self, held: list, names: list[str], scores: list[float]) -> None:
        cost = self._phrases([c for _, c in held]) * self.costs
        best = cost.argmin(axis=1)
        ranked = np.sort(cost, axis=1)
        for (k, _), b, row in zip(held, best, ranked):
            names[k] = self.languages[b]
            scores[k] = float(1 - row[0] / row[1]) if len(row) > 1 else 1.0


def _automaton(codes: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``codes``: a row of ``width`` next states per state, -1 for none."""
    moves, link, size, last = [[-1] * width], [-1], [0], 0
    for c in codes.tolist():
        new, p = len(moves), last
        moves.append([-1] * width)
        size.append(size[last] + 1)
        link.append(0)
        while p != -1 and moves[p][c] == -1:
            moves[p][c] = new
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if size[p] + 1 == size[q]:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(moves[q].copy())
                size.append(size[p] + 1)
                link.append(link[q])
                while p != -1 and moves[p][c] == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return np.array(moves, np.int32)


def fit(samples: dict[str, list[str]], characters: int = 30_000, alphabet: int = 62) -> LanguageModel:
    """A model from texts per language, of which at most ``characters`` are used, evenly from each text.

    The ``alphabet`` most frequent letters are told apart. Without any sample every text is undetermined.
    """
    texts = {}
    for lang in sorted(samples):
        share = max(200, characters // max(1, len(samples[lang])))
        texts[lang] = " ".join(t[:share] for t in samples[lang])[:characters].lower()
    letters = Counter(c for t in texts.values() for c in t if c.isalpha())
    codes = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    known = sorted(letters, key=lambda c: (-letters[c], c))[:alphabet]
    codes[[ord(c) for c in known]] = np.arange(2, 2 + len(known))
    width = 2 + len(known)
    model = LanguageModel(list(texts), codes, width, np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))
    tables, roots, first, costs = [], [], 0, []
    for lang, text in texts.items():
        sample = model._encode(text)
        moves = _automaton(sample[sample != OTHER], width)
        next_state = (moves + first) * width
        restart = np.where(moves[0] >= 0, next_state[0], first * width)
        tables.append(np.where(moves >= 0, next_state, ~restart))
        roots.append(first * width)
        costs.append(math.log2(2 + len(sample)))
        first += len(moves)
    if tables:
        model.moves = np.concatenate(tables).astype(np.int32).ravel()
    model.roots, model.costs = np.array(roots, np.int32), np.array(costs)
    if not tables:
        model.codes = np.zeros_like(codes)
    return model


def fit_on(labelled: DataFrame, rows: int = 150, characters: int = 30_000) -> LanguageModel:
    """Fits on ``labelled`` (text, lang): of each language, the ``rows`` different texts that come first by hash, and no more than
    ``characters`` characters of them. Texts under 40 characters are taken only where a language has too few longer ones. Rows
    without text or language are ignored."""
    texts = labelled.select("text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    # Copies count once, and only hashes are shuffled to find the first texts, in parts before the whole of a language.
    first = texts.select("lang", "hash", (F.length("text") < 40).alias("short")).distinct()
    for keys in (["lang", F.expr("pmod(hash, 64)")], ["lang"]):
        first = first.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("short", "hash"))).filter(F.col("n") <= rows)
    first = first.drop("short")
    sample = texts.join(F.broadcast(first), ["lang", "hash"]).groupBy("lang", "n").agg(
        F.min(F.substring("text", 1, characters)).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["n"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return fit(samples, characters)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by their id's checksum, that no model is fitted on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column (lang, score) for the texts of ``docs``. Null texts and texts without letters are undetermined, score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang", "score"), shared.value.predict(texts.tolist()))))

    return of(F.col(text).cast("string"))


def predict_languages(docs: DataFrame, rows: int = 150, characters: int = 30_000) -> DataFrame:
    """Language of every document (doc_id, text, lang), learnt from the labels of those not held out.

    One row per document: doc_id, held_out, lang_pred, score. Other columns are ignored.
    """
    model = fit_on(docs.filter(~held_out(F.col("doc_id"))), rows, characters)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(docs, model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
