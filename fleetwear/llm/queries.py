"""Jobs over the documents and embeddings tables, each taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm import (exact_dedup, language, licenses, mixing, packing, phrases, privacy, sentence_pieces, simhash,
                           substring_dedup, token_files, vector_forest)
from fleetwear.llm.staging import fresh_path, read_documents


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack(read_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"))


def token_file_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back."""
    folder = fresh_path(spark, "corpus")
    token_files.write_token_files(read_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), folder, end_id=1)
    return token_files.read_token_files(spark, folder)


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest doc_id of each stays."""
    return exact_dedup.exact_groups(read_documents(spark, data_dir), keep_largest=True)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles link at two or fewer differing bits."""
    return simhash.near_duplicates(read_documents(spark, data_dir), shingle=3, distance=2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them."""
    return language.predict_languages(read_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture with set source weights takes from each document, in training order."""
    mixed = mixing.mix(read_documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.size("mix_places")).alias("taken"),
        F.get("mix_places", 0).alias("first_place")).orderBy(F.col("first_place").asc_nulls_last(), "doc_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return vector_forest.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.95)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return privacy.personal_data_report(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses when repeated windows of 35 words are removed, and a digest of the rest."""
    return substring_dedup.remove_repeats(read_documents(spark, data_dir), window=35).drop("kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(read_documents(spark, data_dir))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best fixed phrases of two to four words in each language."""
    return phrases.collocations(read_documents(spark, data_dir), longest=4, least=30, top=2000)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = sentence_pieces.decode(sentence_pieces.encode(read_documents(spark, data_dir), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
