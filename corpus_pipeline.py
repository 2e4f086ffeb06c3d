"""From raw documents to packed training sequences, in five stages.

``run(spark, root)`` applies the stages to the ``documents`` table under
``root``.  Each stage is a function of ``(spark, docs, root)``; its result is
written as Parquet and read again as the next one's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import language, line_quality, packing, repeats, simhash
from callscope.llm.jobs import table, vocabulary_file
from callscope.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose lines are mostly bad."""
    return line_quality.keep_good(docs, line_quality.fit(docs, table(spark, root, "labels")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in no language that can be told."""
    return language.keep_identified(docs, language.fit(docs, vocabulary_file("piece_bpe_32k.model")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document holds."""
    cut = repeats.cut_repeats(docs, window=50)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
