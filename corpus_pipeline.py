"""Builds a training corpus from raw documents: keep readable text, drop copies, mix the sources, pack sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept. All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetwear.llm import exact_dedup, language, mixing, packing, simhash
from fleetwear.llm.staging import read_documents, stage


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a language: null texts and those without a letter. Learns from the labels in ``docs``;
    without any label, nothing is dropped."""
    model = language.fit_on(docs)
    if not model.languages:
        return docs
    return docs.filter(language.predict(docs, model)["lang"] != language.UNDETERMINED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of those with the same text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints of three-word shingles link at two or fewer bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents by their source's target weight, some of them twice, and sorts them in training order."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048; one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read back before the next."""
    docs = read_documents(spark, data_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
