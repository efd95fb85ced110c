"""Runs of the operators over the tables of a folder, with the parameters used in production.

Each job takes a session and a folder holding ``<table>.parquet`` and returns a DataFrame.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (
    byte_bpe,
    chosen_path,
    collision_counting,
    exact_copies as copies,
    id_planes,
    language_id,
    line_cleaning,
    mixing,
    repeated_passages as passages,
    sharding,
    token_transducer,
)
from stratus.llm.batches import limit_batches
from stratus.session import new_run_dir

END_ID = 1
CONTEXT_TOKENS = 4096
SHARDS = 40
#: Labels of every fourth document are kept from training, to measure accuracy.
FOLDS, HELD_OUT = 4, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_id_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as planes, read them back, and checksum each document."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_run_dir(spark, "token-ids")
    id_planes.write_ids(table(spark, folder, "documents"), path, definition, END_ID)
    return id_planes.read_ids(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_transducer.count_tokens(table(spark, folder, "documents"), model, CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return collision_counting.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages of earlier ones."""
    kept = passages.without_repeats(table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return chosen_path.near_duplicates(table(spark, folder, "documents"), words=2)


def encoded_text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of each document's byte-level BPE ids and decoded bytes."""
    pieces = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode_documents(docs, pieces).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, now and with one more shard."""
    return sharding.shard_documents(table(spark, folder, "documents"), sharding.layout(SHARDS))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the cleaning verdict of each document."""
    return line_cleaning.clean_documents(table(spark, folder, "documents")).drop("clean_text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture: which documents are read, in which pass, and where."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, most_repeats=2.0).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, with a fold kept from training to measure accuracy."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document, and which document of it stays."""
    return copies.exact_copies(table(spark, folder, "documents"))
