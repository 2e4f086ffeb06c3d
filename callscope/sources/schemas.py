"""Declared schemas of the call record tables.

Each call is a folder of JSON files; every table holds one file kind,
flattened, with the folder name as ``folder_id``.  Reading with these
schemas avoids inference scans and pins column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY_MOMENT = T.StructType([
    T.StructField("time", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("speaker", T.StringType()),
])

MEETING_INFO = T.StructType([
    T.StructField("folder_id", T.StringType()),
    T.StructField("declared_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("organizer_email", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("all_emails", T.ArrayType(T.StringType())),
    T.StructField("invitees", T.ArrayType(T.StringType())),
])

CALL_SUMMARIES = T.StructType([
    T.StructField("folder_id", T.StringType()),
    T.StructField("declared_id", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("action_items", T.ArrayType(T.StringType())),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("overall_sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("key_moments", T.ArrayType(KEY_MOMENT)),
])

UTTERANCES = T.StructType([
    T.StructField("folder_id", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("speaker_name", T.StringType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("sentiment_type", T.StringType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("average_confidence", T.DoubleType()),
])

ATTENDANCE = T.StructType([
    T.StructField("folder_id", T.StringType()),
    T.StructField("participant_name", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("device", T.StringType()),
])

SPEAKER_TURNS = T.StructType([
    T.StructField("folder_id", T.StringType()),
    T.StructField("speaker_name", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("end_time_ts", T.DoubleType()),
])

SPEAKER_META = T.StructType([
    T.StructField("folder_id", T.StringType()),
    T.StructField("speakers", T.MapType(T.StringType(), T.StringType())),
])

VALENCE_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
])

TABLES = {
    "meeting_info": MEETING_INFO,
    "call_summaries": CALL_SUMMARIES,
    "utterances": UTTERANCES,
    "attendance": ATTENDANCE,
    "speaker_turns": SPEAKER_TURNS,
    "speaker_meta": SPEAKER_META,
    "valence_lexicon": VALENCE_LEXICON,
    "stop_words": STOP_WORDS,
}
