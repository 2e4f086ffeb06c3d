"""Incremental ingestion of call records with Structured Streaming.

``start_call_ingest`` streams ``meeting_info`` and ``call_summaries`` files as
they land and appends each finished call to a Parquet table once both of
its parts exist, whichever arrives first and however far apart.

Each part is reduced on its own side to the call-table columns it fixes
(only the columns the table keeps), packed as one JSON text, and the two
streams are unioned and grouped by folder into ``applyInPandasWithState``.
A folder's state holds the part still waiting for its partner; when the
partner arrives the call is emitted and the state is removed.  State is
therefore bounded by the folders that are incomplete at the moment, not by
all calls ever seen, and late or backfilled parts are never dropped (a
stream-stream join would keep every row of both sides unless a watermark
cut it, and a watermark would drop late parts).  The file sink and the
checkpoint together give exactly-once output: a query restarted from its
checkpoint neither loses nor repeats calls.

``start_weekly_sentiment`` reads that call table as a stream and keeps
weekly call counts and mean scores per call type.  Aggregation state is one
row per (call type, week), so no watermark is needed and late calls are
never dropped; each micro-batch's updated rows are written to their own
folder (re-running a batch overwrites the same folder), and the current
table is the latest row per key.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.operators.calls import CALL_COLUMNS, INFO_DERIVED, SUMMARY_DERIVED, info_side, summary_side
from callscope.sources.schemas import CALL_SUMMARIES, MEETING_INFO

STREAM_CALL_COLUMNS = ["meeting_id", "call_type", "customer_domain", "start_time", "sentiment_score"]

# The state function below runs in Python workers; shipping this module's
# functions by value means workers need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder of files, or over one file given by path."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _pack(side: DataFrame, columns: list[str]) -> DataFrame:
    """(folder_id, part, payload): the side's columns as one JSON text;
    timestamps travel as epoch microseconds so no precision is lost."""
    fields = [F.unix_micros(c).alias(c) if isinstance(side.schema[c].dataType, T.TimestampType) else F.col(c)
              for c in columns]
    return side.select("folder_id", F.to_json(F.struct(*fields)).alias("payload"))


def _unpack(payload: str, schema: T.StructType, columns: list[str]) -> list:
    as_sent = T.StructType([T.StructField(f.name, T.LongType()) if isinstance(f.dataType, T.TimestampType) else f
                            for f in schema.fields if f.name in columns])
    parsed = F.from_json(F.col(payload), as_sent)
    return [F.timestamp_micros(parsed[c]).alias(c) if isinstance(schema[c].dataType, T.TimestampType)
            else parsed[c].alias(c) for c in columns]


PAIR_SCHEMA = "folder_id string, info string, summary string"
WAITING_SCHEMA = "info string, summary string"


def pair_parts(key, batches, state):
    """Per folder: keep the first copy of each part; once both are present,
    emit them together and forget the folder."""
    info, summary = state.get if state.exists else (None, None)
    for pdf in batches:
        for part, payload in zip(pdf["part"], pdf["payload"]):
            if part == "info" and info is None:
                info = payload
            elif part == "summary" and summary is None:
                summary = payload
    if info is not None and summary is not None:
        if state.exists:
            state.remove()
        yield pd.DataFrame({"folder_id": [key[0]], "info": [info], "summary": [summary]})
    else:
        state.update((info, summary))


def streaming_calls(info: DataFrame, summaries: DataFrame, config: CallConfig = DEFAULT_CONFIG,
                    columns: list[str] | None = None) -> DataFrame:
    """Call-table rows (``columns``, default all) from two part streams."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    columns = columns or CALL_COLUMNS
    wanted = [c for c in columns if c != "meeting_id"]
    info_cols = [c for c in wanted if c in INFO_DERIVED]
    summary_cols = [c for c in wanted if c in SUMMARY_DERIVED]
    i_side, s_side = info_side(info, config), summary_side(summaries)
    parts = (_pack(i_side, info_cols).withColumn("part", F.lit("info"))
             .unionByName(_pack(s_side, summary_cols).withColumn("part", F.lit("summary"))))
    paired = parts.groupBy("folder_id").applyInPandasWithState(
        pair_parts, PAIR_SCHEMA, WAITING_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    out = paired.select(F.col("folder_id").alias("meeting_id"),
                        *_unpack("info", i_side.schema, info_cols), *_unpack("summary", s_side.schema, summary_cols))
    return out.select(*columns)


def start_call_ingest(spark: SparkSession, info_path: str, summaries_path: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, columns=None):
    """Start the ingestion query; returns the ``StreamingQuery``."""
    info = read_stream(spark, info_path, MEETING_INFO)
    summaries = read_stream(spark, summaries_path, CALL_SUMMARIES)
    calls = streaming_calls(info, summaries, columns=columns)
    writer = (calls.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_call_stream(spark: SparkSession, calls_dir: str) -> DataFrame:
    """The call table written by ``start_call_ingest``, as a stream."""
    return spark.readStream.schema("meeting_id string, call_type string, customer_domain string, start_time timestamp, "
                                   "sentiment_score double").parquet(calls_dir)


def write_updates(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start writing the rows that each micro-batch changed to a folder of its own."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"batch={batch_id}"))

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest row per key of what ``write_updates`` wrote."""
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return spark.read.parquet(out_dir).withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn")


def start_weekly_sentiment(spark: SparkSession, calls_dir: str, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True, allowed_lateness: str | None = None):
    """Start the weekly aggregation over the streamed call table."""
    calls = read_call_stream(spark, calls_dir).filter(F.col("start_time").isNotNull())
    if allowed_lateness:
        calls = calls.withWatermark("start_time", allowed_lateness)
    # Weeks start on Monday: epoch-aligned 7-day windows shifted by 4 days.
    weekly = calls.groupBy("call_type", F.window("start_time", "7 days", "7 days", "4 days").alias("w")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.avg("sentiment_score").alias("avg_score"))
    return write_updates(weekly.select("call_type", F.col("w.start").alias("week_start"), "n_calls", "avg_score"),
                         out_dir, checkpoint_dir, available_now)


def current_weekly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The weekly table as of the latest batch."""
    return latest_rows(spark, out_dir, ["call_type", "week_start"]).select("call_type", "week_start", "n_calls", "avg_score")
