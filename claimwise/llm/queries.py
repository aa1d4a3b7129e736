"""Runnable jobs over a folder with a ``documents`` table: each applies one operator to whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import (
    benchmark_leaks,
    byte_pairs,
    exact_copies,
    fill_in_middle,
    language_id,
    repeated_bytes,
    repeated_windows,
    sequence_packing,
    shard_packing,
    similar_texts,
    token_counts,
    toxicity,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that ``TOKENIZER_DIR`` names, read where the job starts."""
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = documents(spark, folder).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def corpus_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, to compare corpora cheaply."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(documents(spark, folder).select("doc_id", "text"), ranks)
    decoded = byte_pairs.decode_ids(encoded.drop("text"), ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near-equal size for parallel readers, with every document's place in its shard."""
    placed = shard_packing.assign_shards(documents(spark, folder), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def corpus_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays when texts differ at most in white space."""
    return exact_copies.exact_copies(documents(spark, folder))


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id; keeps held-out documents the same from run to run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    network = language_id.train_network(docs.where(_fold(3) != 1))
    found = language_id.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_model(docs, labels.where(_fold(5) != 0))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def corpus_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and how much of it."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return benchmark_leaks.benchmark_leaks(documents(spark, folder), benchmark)


def corpus_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that documents with smaller ids already hold."""
    return repeated_windows.repeated_words(documents(spark, folder)).drop("kept_text")


def corpus_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text that repeats anywhere in the corpus, and a digest of the rest."""
    return repeated_bytes.repeated_bytes(documents(spark, folder)).drop("kept")


def corpus_similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similar_texts.similar_groups(documents(spark, folder))


def corpus_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text rebuilt from it."""
    changed = fill_in_middle.fill_in_middle(documents(spark, folder).select("doc_id", "text"))
    return changed.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                          F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def corpus_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 4096 tokens."""
    packed = sequence_packing.pack_sequences(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packed.drop("token_ids")
