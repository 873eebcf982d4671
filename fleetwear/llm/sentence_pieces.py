"""SentencePiece ids of texts and the way back, segmenting each distinct marked word once.

SentencePiece marks every space and then segments the text as a whole. Where no piece of the vocabulary holds a marker
behind another character, no segment crosses from one marked word into the next. Each task therefore keeps a table of the
distinct marked words that it meets, segments a word when it first appears, and joins the ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.encoder import IdTable
from fleetwear.llm.staging import SLICE, in_slices

MARK = "▁"
CHUNK = re.compile(" +[^ ]*")
ROUND = 1_000_000  # characters whose words are looked up together


class ChunkEncoder:
    """Encodes texts with a ``sentencepiece`` model; keeps the ids of about ``keep`` distinct marked words.

    The way by words needs a model that leaves characters as they are, starts texts with a marker and has no piece with a
    marker behind another character. With any other model, whole texts are segmented.
    """

    def __init__(self, path: str, keep: int = 200_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        probe = "  a  ﬁ² Ａ́ "
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = self.model.normalize(probe) == MARK + probe.replace(" ", MARK) and not any(
            MARK in n.lstrip(MARK) for n in names)
        self.keep = keep
        self.table = IdTable()

    def _round(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.table.known) > self.keep:
            self.table = IdTable()
        split = []
        for text in texts:
            text = text.replace(MARK, " ")  # the two are the same to the model
            if text and (text[0] == " " or "  " in text):
                split.append([c[1:] for c in CHUNK.findall(" " + text)])
            else:
                split.append(text.split(" ") if text else [])
        new = list(set(chain.from_iterable(split)).difference(self.table.known))
        # Encoding puts a marker before a word, but gives an empty one no ids at all; of two markers, one is left over.
        ids = self.model.encode([w or " " for w in new], num_threads=1)
        if "" in new:
            ids[new.index("")] = [self.model.piece_to_id(MARK)]
        self.table.add_lists(new, ids)
        return self.table.texts(split)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, equal to encoding it whole; null counts as empty."""
        held, size = [], 0
        for text in texts:
            if not self.by_word:
                yield np.array(self.model.encode(text or "", num_threads=1), np.uint32)
                continue
            held.append(text or "")
            size += len(held[-1])
            if size >= ROUND:
                yield from self._round(held)
                held, size = [], 0
        if held:
            yield from self._round(held)


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """This process's encoder for a model file, so that tasks of one worker share its table."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Ids of documents (doc_id, text) under the SentencePiece file ``model``, each with the end id behind them.

    One row per document: doc_id and ids. Null and empty texts hold only the end id; repeated rows all appear; other
    columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(model)
        end = np.array([enc.model.eos_id()], np.int32)
        for batch in in_slices(batches):
            ids = [np.concatenate([i.astype(np.int32), end]) for i in enc.encode(batch["text"].to_pylist())]
            starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(starts, np.concatenate(ids))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, what the ids stand for. Control ids such as the end give no text; null ids
    count as none. The text equals the one that was encoded but for markers in it, which come back as spaces."""

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        sp, parts = encoder(model).model, []
        for at in range(0, len(ids), SLICE):
            part = ids.slice(at, SLICE).fill_null([])
            starts, flat = part.offsets.to_numpy(), part.values.to_numpy()
            parts.append(pa.array([sp.decode(flat[a:b].tolist()) if b > a else "" for a, b in zip(starts, starts[1:])], pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encoded.withColumn("text", text_of("ids"))
