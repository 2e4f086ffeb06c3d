"""Record jobs: sentence and attendance tables, keyed merges, data checks
and action-item analyses."""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import actions as AC
from callscope.operators import attendance as AT
from callscope.operators import calls as CL
from callscope.operators import quality as QY
from callscope.plans.common import calls, themed_calls
from callscope.session import materialize, run_dir, shared_dir
from callscope.sources.tables import read_table, read_with_extra_keys


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def load_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Write the sentence table and return it."""
    out = os.path.join(run_dir(spark, "load_sentences"), "sentences")
    return _write_and_read(spark, QY.sentences(read_table(spark, root, "utterances")), out)


def load_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Write the attendance table and return it."""
    out = os.path.join(run_dir(spark, "load_attendance"), "attendance")
    return _write_and_read(spark, QY.attendance_events(read_with_extra_keys(spark, root, "attendance")), out)


def merged_sentences(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The keyed sentence table under ``table_dir`` as its last finished merge
    left it, with each row's ``bucket``; None before the first merge."""
    try:
        merges = spark.read.parquet(os.path.join(table_dir, "merges"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    # One row per bucket, whatever the number of sentences.
    latest = merges.groupBy("bucket").agg(F.max("version").alias("version"))
    rows = spark.read.parquet(os.path.join(table_dir, "rows"))
    return rows.join(F.broadcast(latest), ["bucket", "version"], "left_semi").select(*QY.SENTENCE_COLUMNS, "bucket")


def merge_sentence_table(spark: SparkSession, table_dir: str, incoming: DataFrame, buckets: int = 256) -> DataFrame:
    """Merge ``incoming`` sentence rows into the keyed table under ``table_dir``,
    made on first use, and return the merged table.

    Calls are dealt to buckets, and only the buckets that a delivery touches are
    written again, each as a new version.  A merge counts once its versions are
    listed under ``merges``, so one that fails midway changes nothing, and
    readers of the earlier version are not disturbed.  Merging the same rows
    again leaves the table's content as it is."""
    bucket = F.pmod(F.hash("meeting_id"), F.lit(buckets))
    fresh = materialize(QY.one_copy_per_key(incoming, ["meeting_id", "index"]).withColumn("bucket", bucket), "delivery")
    touched = fresh.select("bucket").distinct()
    existing = merged_sentences(spark, table_dir)
    if existing is not None:
        existing = existing.join(F.broadcast(touched), "bucket", "left_semi").select(*fresh.columns)
    version = time.time_ns()
    (QY.upsert(existing, fresh, ["meeting_id", "index"]).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(os.path.join(table_dir, "rows", f"version={version}")))
    touched.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "merges"))
    return merged_sentences(spark, table_dir).select(*QY.SENTENCE_COLUMNS)


def merge_sentences(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Upsert delivered transcript rows into a keyed sentence table that lasts
    between runs: ``table_dir``, or one in the shared folder for each ``root``.
    Returns the merged rows of the keys that were delivered."""
    if table_dir is None:
        table_dir = os.path.join(shared_dir(spark), "callscope", "sentence_table", hashlib.sha256(root.encode()).hexdigest())
    delivered = QY.sentences(read_table(spark, root, "utterances"))
    merged = merge_sentence_table(spark, table_dir, delivered)
    return merged.join(delivered.select("meeting_id", "index").distinct(), ["meeting_id", "index"], "left_semi")


def validate_call_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the problem list, the bad records themselves and the clean call
    table apart; return the problems."""
    info = read_table(spark, root, "meeting_info")
    summaries = read_table(spark, root, "call_summaries")
    out = run_dir(spark, "validate_call_records")
    problems = _write_and_read(spark, QY.call_record_problems(info, summaries), os.path.join(out, "quarantine"))
    for name, rows in (("quarantined_info", info), ("quarantined_summaries", summaries)):
        QY.quarantined_rows(rows, problems).write.mode("errorifexists").parquet(os.path.join(out, name))
    clean = CL.build_calls(info, summaries).join(
        problems.selectExpr("folder_id AS meeting_id"), "meeting_id", "left_anti")
    clean.write.mode("errorifexists").parquet(os.path.join(out, "clean_calls"))
    return problems


def validate_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the quarantine of duplicated or malformed transcript rows."""
    out = os.path.join(run_dir(spark, "validate_sentences"), "quarantine")
    return _write_and_read(spark, QY.sentence_problems(read_table(spark, root, "utterances")), out)


def action_item_owners(spark: SparkSession, root: str) -> DataFrame:
    return AC.action_item_owners(read_table(spark, root, "call_summaries"))


def follow_up_rate(spark: SparkSession, root: str) -> DataFrame:
    return AC.follow_up_rate(calls(spark, root))


def next_best_action(spark: SparkSession, root: str) -> DataFrame:
    return AC.next_best_action(themed_calls(spark, root))


def attendance_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per call and participant: presence intervals and time present."""
    return AT.attendance_presence(read_table(spark, root, "attendance"))
