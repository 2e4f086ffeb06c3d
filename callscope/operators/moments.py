"""Key moments beside the transcript."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import strip_outer


def key_moment_context(calls: DataFrame, sentences: DataFrame) -> DataFrame:
    """What was being said at each key moment: the sentence that began last by
    then.  Of sentences that began together, the largest position wins, then
    the largest text and name.

    An as-of join: moments and sentences of a call are sorted together by time
    and each moment takes the last sentence before it, so the work is one sort
    and no sentence meets more than its own call."""
    moments = calls.select("meeting_id", F.posexplode("key_moments").alias("moment_index", "_m")).select(
        "meeting_id", "moment_index", F.col("_m.type").alias("type"), F.col("_m.speaker").alias("_speaker"),
        F.col("_m.time").alias("_time"), F.lit(True).alias("_is_moment"))
    spoken = sentences.filter(F.col("time").isNotNull()).select(
        F.col("folder_id").alias("meeting_id"), F.col("time").alias("_time"), F.lit(False).alias("_is_moment"),
        F.struct("idx", "sentence", "speaker_name").alias("_said"))
    # A moment without a time sorts before every sentence and so finds none.
    so_far = Window.partitionBy("meeting_id").orderBy("_time", "_is_moment", "_said").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    together = moments.unionByName(spoken, allowMissingColumns=True)
    found = together.withColumn("_last", F.last("_said", ignorenulls=True).over(so_far)).filter("_is_moment")
    return found.select(
        "meeting_id", "moment_index", "type", F.col("_last.idx").alias("idx"),
        F.col("_last.speaker_name").alias("speaker_name"), F.col("_last.sentence").alias("sentence"),
        (F.lower(strip_outer("_speaker")) == F.lower(strip_outer("_last.speaker_name"))).alias("same_speaker"))
