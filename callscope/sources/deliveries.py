"""Incremental loading of call folders as they are delivered.

``ingest`` reads the JSON files under a landing folder (``<call>/<file>.json``)
that no earlier run has read, each once and as one text, and appends their rows
to one table per kind of file.  Which files are done is kept by the stream's
checkpoint, so a run that stops halfway is taken up again without losing or
doubling a file, and a run without new files changes nothing.

Tables lie under ``tables/<name>/batch=<number>``.  Events keep every key: those
without a column of their own are in the map ``other_keys``.  Texts that are not
whole JSON go to the table ``quarantine``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.sources import folders as FO

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 200     # Spark's own setting takes a task for each of the first 10,000 files
TEXTS = T.ArrayType(T.StringType())
EVENT_KEYS = {"participantName": "participant_name", "timestamp": "timestamp", "type": "type", "time": "time", "device": "device"}


def _documents(texts: DataFrame, table: str, schema: T.DataType) -> DataFrame:
    return texts.filter(F.col("file") == FO.FILES[table]).select("folder_id", F.from_json("value", schema).alias("doc"))


def tables_of(texts: DataFrame) -> dict[str, DataFrame]:
    """The rows of every table in ``texts(folder_id, file, value)``."""
    whole = F.get_json_object("value", "$").isNotNull()
    good = texts.filter(whole)
    info = _documents(good, "meeting_info", FO.MEETING_INFO_JSON).select("folder_id", "doc.*")
    summaries = _documents(good, "call_summaries", FO.SUMMARY_JSON).select("folder_id", "doc.*")
    sentences = _documents(good, "utterances", FO.TRANSCRIPT_JSON).select("folder_id", F.inline("doc.data"))
    events = _documents(good, "attendance", TEXTS).select("folder_id", F.explode("doc").alias("event")).select(
        "folder_id", F.from_json("event", FO.EVENT_JSON).alias("known"),
        F.from_json("event", T.MapType(T.StringType(), T.StringType())).alias("every"))
    return {
        "meeting_info": FO.info_rows(info),
        "call_summaries": FO.summary_rows(summaries),
        "utterances": FO.sentence_rows(sentences),
        "attendance": events.select("folder_id", *[F.col(f"known.{key}").alias(name) for key, name in EVENT_KEYS.items()], F.map_filter(
            "every", lambda key, value: ~key.isin(*EVENT_KEYS) & value.isNotNull()).alias("other_keys")),
        "quarantine": texts.filter(~whole),
    }


def ingest(spark: SparkSession, landing: str, out: str) -> None:
    """Adds the folders that are new under ``landing`` to the tables under ``out``."""
    def store(texts: DataFrame, number: int) -> None:
        # Call files are small: dealt anew, they make no more tasks and table files than any shuffle.
        texts = texts.hint("rebalance").persist()
        for name, rows in tables_of(texts).items():
            # A batch that is repeated after a crash replaces what it left behind.
            rows.write.mode("overwrite").parquet(os.path.join(out, "tables", name, f"batch={number}"))
        texts.unpersist()

    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, LISTING_TASKS)
    try:
        # Only the folders are matched here; what is in them is listed by tasks.
        files = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.json").load(os.path.join(landing, "*"))
        texts = files.select(FO.folder_id().alias("folder_id"), F.regexp_extract("_metadata.file_path", r"([^/]+)$", 1).alias("file"), "value")
        texts.writeStream.foreachBatch(store).option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(
            availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(LISTING, before)


def delivered(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table of all folders read so far, with the ``batch`` each came in."""
    return spark.read.parquet(os.path.join(out, "tables", table))
