"""Record checks, quarantine and keyed merges for the raw call tables.

Problems are derived with one aggregation per key (map-side combined), so
a heavily repeated key costs one partial row per task, and a merge keeps
one whole copy per key chosen deterministically, which makes re-running a
merge with the same input a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTIMENT_LABELS = ("very-negative", "negative", "mixed-negative", "mixed-positive", "positive", "very-positive")
SENTENCE_LABELS = ("positive", "neutral", "negative")
SENTENCE_COLUMNS = ["meeting_id", "index", "speaker_name", "sentence", "sentiment_type", "time", "end_time", "confidence"]


def sentences(utterances: DataFrame) -> DataFrame:
    """Sentence table: one row per utterance row, columns renamed, values unchanged."""
    return utterances.select(
        F.col("folder_id").alias("meeting_id"), F.col("idx").alias("index"), "speaker_name", "sentence",
        "sentiment_type", "time", "end_time", F.col("average_confidence").alias("confidence"))


def attendance_events(attendance: DataFrame) -> DataFrame:
    """Join/leave events keyed by call, every column kept (extra keys included)."""
    extra = [c for c in attendance.columns if c not in ("folder_id", "participant_name", "timestamp", "type", "time")]
    return attendance.select(F.col("folder_id").alias("meeting_id"), F.col("participant_name").alias("participantName"),
                             "timestamp", "type", "time", *extra)


def one_copy_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per key: the smallest copy in column order, so the choice
    is the same on every run."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r")).select(*keys, "_r.*").select(*rows.columns)


def merge_by_key(existing: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: incoming keys replace existing ones, repeated copies collapse to one."""
    return upsert(existing, one_copy_per_key(incoming, keys), keys)


def upsert(existing: DataFrame | None, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """``fresh``, which holds each key once, and the existing rows of other keys."""
    if existing is None:
        return fresh
    return existing.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)


def quarantined_rows(rows: DataFrame, problems: DataFrame) -> DataFrame:
    """The whole rows of one raw table whose folder has problems, with the list
    of them as ``problems``; repeated rows stay repeated."""
    listed = problems.groupBy("folder_id").agg(F.sort_array(F.collect_set("problem")).alias("problems"))
    return rows.join(listed, "folder_id", "inner").select(*rows.columns, "problems")


def call_record_problems(info: DataFrame, summaries: DataFrame) -> DataFrame:
    """(folder_id, problem) for every data problem of a call folder."""
    i = info.select("folder_id", "title", "start_time", "end_time", "all_emails", F.lit(True).alias("_i"))
    s = summaries.select("folder_id", "overall_sentiment", "sentiment_score", F.lit(True).alias("_s"))
    j = i.join(s, "folder_id", "full")
    score = F.col("sentiment_score")
    label = F.col("overall_sentiment")
    checks = [
        ("missing_summary", F.col("_s").isNull()),
        ("missing_info", F.col("_i").isNull()),
        ("null_title", F.col("_i") & F.col("title").isNull()),
        ("null_start_time", F.col("_i") & F.col("start_time").isNull()),
        ("end_before_start", F.col("end_time") < F.col("start_time")),
        ("score_out_of_range", score.isNotNull() & ((score < 1) | (score > 5))),
        ("null_score", F.col("_s") & score.isNull()),
        ("unknown_sentiment_label", label.isNotNull() & ~label.isin(*SENTIMENT_LABELS)),
        ("no_emails", F.col("_i") & (F.coalesce(F.size("all_emails"), F.lit(0)) <= 0)),
    ]
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (j.select("folder_id", F.explode(F.filter(flagged, lambda p: p.isNotNull())).alias("problem")))


def sentence_problems(utterances: DataFrame) -> DataFrame:
    """(folder_id, idx, problem) for duplicated or malformed transcript rows."""
    per_key = utterances.groupBy("folder_id", "idx").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("sentence").isNull().cast("int")).alias("_ns"),
        F.max(F.col("speaker_name").isNull().cast("int")).alias("_nsp"),
        F.max(F.coalesce((F.col("end_time") < F.col("time")).cast("int"), F.lit(0))).alias("_neg"),
        F.max((F.col("sentiment_type").isNotNull() & ~F.col("sentiment_type").isin(*SENTENCE_LABELS)).cast("int"))
        .alias("_lab"),
    )
    flagged = F.array(
        F.when(F.col("_n") > 1, F.lit("duplicate")),
        F.when(F.col("_ns") == 1, F.lit("null_sentence")),
        F.when(F.col("_nsp") == 1, F.lit("null_speaker")),
        F.when(F.col("_neg") == 1, F.lit("negative_duration")),
        F.when(F.col("_lab") == 1, F.lit("unknown_label")),
    )
    return per_key.select("folder_id", "idx", F.explode(F.filter(flagged, lambda p: p.isNotNull())).alias("problem"))
