"""Runnable jobs ``job(spark, root)`` over the document, vector and page tables
under ``root``; each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import (
    host_trust, language, line_quality, packing, pieces, repeated_bytes, repeats, resampling, simhash, syncmers, token_files,
    vector_search)
from callscope.session import run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A file of the folder of public vocabularies that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle=3, max_bits=3)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 1,024 tokens that hold every document."""
    return packing.pack_documents(table(spark, root, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document to compressed token files and reads them back."""
    path = run_dir(spark, "tokens")
    token_files.write(table(spark, root, "documents"), path, vocabulary_file("word_bpe_49k.json"))
    return token_files.read(spark, path)


def varied_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document under merge-dropout, with the digest
    of the text that they decode to."""
    model = vocabulary_file("piece_bpe_32k.model")
    decoded = pieces.encode(table(spark, root, "documents"), model, decoded=True)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def syncmer_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document."""
    return syncmers.fingerprints(table(spark, root, "documents"))


# Rules on crawled URLs: host and path, and the verdict where they fit.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page."""
    return host_trust.judge_pages(table(spark, root, "pages"), URL_RULES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, root, "documents")
    return line_quality.score_documents(docs, line_quality.fit(docs, table(spark, root, "labels")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, root, "documents")
    return language.identify(docs, language.fit(docs, vocabulary_file("piece_bpe_32k.model")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = table(spark, root, "embeddings")
    return vector_search.search(vectors, vectors.filter("vec_id % 50 = 0"), nearest=5)


def repeat_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps when passages of earlier documents are cut."""
    kept = repeats.without_repeats(table(spark, root, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Ranks the tenth of the documents that looks most like the benchmark texts."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps when all byte strings that occur twice are cut."""
    kept = repeated_bytes.without_repeats(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
