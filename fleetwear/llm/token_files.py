"""Token ids of a corpus as flat binary files that training jobs memory-map.

A corpus folder holds, for each shard K of documents in ascending order of doc_id:

    tokens-K.bin     ids of all its documents in a row, unsigned 16- or 32-bit little-endian
    offsets-K.bin    64-bit offsets into that file, in ids: one per document and the end
    documents-K.bin  64-bit document ids (the smallest 64-bit integer stands for null)

and the Parquet table ``shards`` (shard, documents, tokens, width, base). A document's position in the whole corpus
is its shard's base plus its offset; bases are prefix sums of the shards' sizes.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm.encoder import encoder
from fleetwear.llm.staging import id_for_python, id_from_python, stage


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that driver and executors share."""
    if "://" not in folder or folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encodes documents (doc_id, text), appends ``end_id`` to each and writes them below the new ``folder``.

    Null and empty texts hold only ``end_id``; null ids come first; rows that share a doc_id are all written. A task
    writes under a name of its own and renames when done, so one that is run again leaves no half-written shard.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, (store, root), shard = encoder(tokenizer), _store(folder), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if enc.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        own, sizes, ids, out = f"{root}/{uuid.uuid4().hex}", [], [], None
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{own}-tokens")
            for ids_of_text in enc.encode(batch["text"]):
                tokens = np.append(ids_of_text, end_id).astype(kind)
                sizes.append(len(tokens))
                out.write(tokens.tobytes())
            ids.append(batch["doc_id"].to_numpy(np.int64))
        if out is None:
            return
        out.close()
        for name, values in (("offsets", np.cumsum([0, *sizes])), ("documents", np.concatenate(ids))):
            with store.open_output_stream(f"{own}-{name}") as f:
                f.write(values.astype("<i8").tobytes())
        for name in ("tokens", "offsets", "documents"):
            store.move(f"{own}-{name}", f"{root}/{name}-{shard:06d}.bin")
        yield pd.DataFrame({"shard": [shard], "documents": [len(sizes)], "tokens": [sum(sizes)],
                            "width": [kind.itemsize]})

    spark = docs.sparkSession
    ordered = docs.select(id_for_python(), F.col("text").cast("string")).withColumn(
        "tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    shards = stage(ordered.select("doc_id", "text").mapInPandas(
        write, "shard long, documents long, tokens long, width int"), "shards")
    rows = sorted(shards.collect())  # one small row per shard
    bases = [0, *accumulate(r["tokens"] for r in rows)]
    spark.createDataFrame([(*r, b) for r, b in zip(rows, bases)],
                          "shard long, documents long, tokens long, width int, base long"
                          ).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document from the files: doc_id, start in the corpus, n_tokens, and the crc32 of its ids as 32-bit."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        local = isinstance(store, fs.LocalFileSystem)

        def load(name: str, shard: int, kind: str) -> np.ndarray:
            path = f"{root}/{name}-{shard:06d}.bin"
            with (pa.memory_map(path) if local else store.open_input_file(path)) as f:
                return np.frombuffer(f.read_buffer(), kind)

        for batch in batches:
            for shard, width, base in zip(batch["shard"], batch["width"], batch["base"]):
                tokens = load("tokens", shard, f"<u{width}")
                offsets, ids = load("offsets", shard, "<i8"), load("documents", shard, "<i8")
                for at in range(0, len(ids), 10_000):
                    own = ids[at:at + 10_000]
                    ends = offsets[at:at + len(own) + 1]
                    yield pd.DataFrame({
                        "doc_id": own, "start": base + ends[:-1],
                        "n_tokens": np.diff(ends),
                        "ids_crc32": [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]})

    shards = spark.read.parquet(f"{folder}/shards")
    spread = shards.repartition(max(1, min(shards.count(), 10_000)), "shard")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long").withColumn(
        "doc_id", id_from_python())
