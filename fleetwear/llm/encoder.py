"""Token ids of many texts at once, encoding each distinct word only once.

Byte-level and word-level BPE tokenizers split a text before every single space or line break that stands between two
non-space characters, so the ids of a text are the ids of its pieces in a row. A corpus repeats most of its words;
remembering their ids is several times faster than encoding every text in full, with equal results.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT = re.compile(r"(?<=\S)(?= \S)")
#: A Latin word, perhaps after a line break and before ASCII punctuation other than an apostrophe: the three never share a
#: token. U+0130 is left out, as its lower case ends in an accent that belongs with the punctuation.
PARTS = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)((?:[!-&(-/:-@\[-`{-~]\S*)?)")
TOGETHER = 2_000  # words of letters encoded as one text
ROUND = 4_000_000  # characters whose words are looked up together, each distinct one once


class IdTable:
    """Ids of many distinct pieces of text in one flat array, found by the piece."""

    def __init__(self, kind: type = np.uint32):
        self.known: dict[str, int] = {}
        self.flat, self.starts, self.sizes = np.empty(1 << 20, kind), np.zeros(1 << 18, np.int32), np.zeros(1 << 18, np.int32)
        self.used = 0

    def add(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Stores new ``pieces``, whose ids stand in a row in ``ids``."""
        count, end = len(self.known), len(self.known) + len(pieces)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        while end > len(self.sizes):
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.flat[self.used:self.used + len(ids)] = ids
        self.sizes[count:end] = sizes
        self.starts[count:end] = self.used + np.cumsum(sizes) - sizes
        self.known.update(zip(pieces, range(count, end)))
        self.used += len(ids)

    def add_lists(self, pieces: list[str], ids: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        self.add(pieces, np.fromiter(chain.from_iterable(ids), self.flat.dtype, int(sizes.sum())), sizes)

    def find(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, pieces), np.int32, len(pieces))

    def gather(self, at: np.ndarray) -> np.ndarray:
        """The ids of the pieces numbered ``at``, in a row."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes, dtype=np.int64)
        return self.flat[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]

    def texts(self, pieces: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text from its pieces, all of them known."""
        return self.cut(self.find(list(chain.from_iterable(pieces))), list(map(len, pieces)))

    def cut(self, at: np.ndarray, counts: Iterable[int]) -> list[np.ndarray]:
        """The ids of texts that consist of ``counts`` pieces each, numbered ``at`` in a row."""
        ends = np.cumsum(np.concatenate([[0], self.sizes[at]]), dtype=np.int64)[np.cumsum(counts)]
        return np.split(self.gather(at).astype(np.uint32), ends[:-1])


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file; keeps the ids of about ``keep`` distinct words.

    A piece is named by its word if a space comes before it, by itself if it starts with a line break, and otherwise by
    itself after a space.
    """

    def __init__(self, path: str, keep: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        names = self.tokenizer.get_vocab()
        self.marks_end = any(n.endswith("</w>") and len(n) > 6 for n in names)  # or the space before a word starts its first token
        self.marked = np.zeros(max(names.values()) + 1, bool)
        self.marked[[i for n, i in names.items() if (n.endswith("</w>") if self.marks_end else n.startswith("Ġ"))]] = True
        self.keep = keep
        self.table = self._empty()

    def _empty(self) -> IdTable:
        return IdTable(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _encode_new(self, names: Iterable[str]) -> None:
        new = set(names).difference(self.table.known)
        letters = [p for p in new if p.isalpha()]
        for at in range(0, len(letters), TOGETHER):
            self._encode_letters(letters[at:at + TOGETHER])
        rest = list(new.difference(self.table.known))
        for at in range(0, len(rest), 20_000):
            part = rest[at:at + 20_000]
            texts = [p[1:] if p[0] == " " else p if p[0] == "\n" else " " + p for p in part]
            self.table.add_lists(part, [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _encode_letters(self, words: list[str]) -> None:
        """Encodes words as one text, which is faster than one by one, and cuts the ids where a word begins or ends.

        Stores nothing if the marks do not show one unit per word, as when lower case adds an accent to a letter.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids)
        marks = np.flatnonzero(self.marked[ids])
        if len(marks) == len(words):
            self.table.add(words, ids, np.diff(marks, prepend=-1) if self.marks_end else np.diff(marks, append=len(ids)))

    def _learn(self, new: set[str]) -> None:
        """Adds unknown pieces: first words apart from the line break before and the marks behind them, then the whole."""
        whole, parts = [], []
        for name in new:
            m = PARTS.fullmatch(name)
            if m and (m[1] or m[3]):
                whole.append(name)
                parts += (" " + m[1], " " + m[2] if m[1] else m[2], " " + m[3])
        self._encode_new(chain(new.difference(whole), parts))
        if whole:
            at = self.table.find(parts)
            self.table.add(whole, self.table.gather(at), self.table.sizes[at].reshape(-1, 3).sum(axis=1))

    def _round(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.table.known) > self.keep:
            self.table = self._empty()
        column = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        coded, offsets = column.flatten().dictionary_encode(), column.offsets.to_numpy()
        words, own = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        firsts = [" " + words[k] for k in own[offsets[:-1]]]
        # Texts with white space next to a cut are split anew.
        loose = np.fromiter((w[-1:].isspace() or not w for w in words), bool, len(words))
        again = np.flatnonzero(np.maximum.reduceat(loose[own], offsets[:-1]))
        anew = [[" " + piece for piece in SPLIT.split(texts[k])] for k in again]
        names = [w for w, odd in zip(words, loose) if not odd]
        kept = [name for k, name in enumerate(firsts) if not loose[own[offsets[k]]]]
        self._learn(set(chain(names, kept, *anew)).difference(self.table.known))
        places = np.zeros(len(words), np.int32)
        places[~loose] = self.table.find(names)
        at = places[own]
        for k, name in enumerate(firsts):
            at[offsets[k]] = self.table.known.get(name, 0)
        ids = self.table.cut(at, np.diff(offsets))
        for k, pieces in zip(again, anew):
            ids[k] = self.table.cut(self.table.find(pieces), [len(pieces)])[0]
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text (unsigned 32-bit), equal to encoding it whole without special tokens; null counts as empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= ROUND:
                yield from self._round(held)
                held, size = [], 0
        if held:
            yield from self._round(held)


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file, so that tasks of one worker share what it has learnt."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]
