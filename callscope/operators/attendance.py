"""Presence of each participant in each call, from join and leave events.

Events arrive out of order, repeated and with rejoins.  Per (call,
participant) the events are put in time order (a leave sorts before a join
at the same instant, so a reconnect does not break a presence interval) and
read as a two-state machine: a join while absent opens an interval, the
next leave closes it, and repeated joins or leaves change nothing.  An
interval still open after the last event closes at the call's last
attendance event.

Plan: events are shuffled once, by (call, participant); removing exact
duplicates, the ordered windows and both later aggregations are keyed by
that pair or a superset of it, so they all reuse that one shuffle and one
sort.  A call with very many participants spreads over tasks by
participant; the per-call end time is a separate map-side combined
aggregate joined to the per-participant rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_TYPES = ("Join", "Leave")


def presence_intervals(attendance: DataFrame) -> DataFrame:
    """One row per presence interval: (meeting_id, participant_name, interval,
    start, end); ``end`` is null while the interval is open at the last event.

    Events without a participant, a time or a known type are left out.
    """
    key = ["meeting_id", "participant_name"]
    ev = (attendance
          .filter(F.col("participant_name").isNotNull() & F.col("time").isNotNull()
                  & F.col("type").isin(*EVENT_TYPES))
          .select(F.col("folder_id").alias("meeting_id"), "participant_name", "time", "type", "timestamp",
                  F.when(F.col("type") == "Leave", 0).otherwise(1).alias("_ord"))
          .repartition(*key)
          .dropDuplicates())
    order = Window.partitionBy(*key).orderBy("time", "_ord", F.col("timestamp").asc_nulls_last())
    prev = F.lag("type").over(order)
    opens = (F.col("type") == "Join") & (prev.isNull() | (prev == "Leave"))
    numbered = ev.withColumn("_open", opens.cast("int")).withColumn(
        "interval", F.sum("_open").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.filter(F.col("interval") > 0)
            .groupBy(*key, "interval")
            .agg(F.min("time").alias("start"),
                 F.min(F.when(F.col("type") == "Leave", F.col("time"))).alias("end")))


def call_last_event(attendance: DataFrame) -> DataFrame:
    """(meeting_id, last_event): the latest event time of each call."""
    return attendance.groupBy(F.col("folder_id").alias("meeting_id")).agg(F.max("time").alias("last_event"))


def attendance_presence(attendance: DataFrame) -> DataFrame:
    """Per (call, participant): intervals present, first join, last leave,
    seconds and minutes present, and whether they were still present at the
    call's last event.  Participants who never joined do not appear."""
    iv = presence_intervals(attendance)
    per = (iv.groupBy("meeting_id", "participant_name")
           .agg(F.count(F.lit(1)).alias("n_intervals"),
                F.min("start").alias("first_join"),
                F.max("end").alias("last_leave"),
                F.sum(F.greatest(F.col("end") - F.col("start"), F.lit(0.0))).alias("_closed"),
                F.max_by("start", "interval").alias("_open_start"),
                F.max_by(F.col("end").isNull(), "interval").alias("present_at_end")))
    tail = F.when(F.col("present_at_end"), F.greatest(F.col("last_event") - F.col("_open_start"), F.lit(0.0))
                  ).otherwise(0.0)
    seconds = F.coalesce(F.col("_closed"), F.lit(0.0)) + tail
    return (per.join(call_last_event(attendance), "meeting_id", "left")
            .select("meeting_id", "participant_name", "n_intervals", "first_join", "last_leave",
                    seconds.alias("seconds_present"), F.round(seconds / 60.0, 2).alias("minutes_present"),
                    "present_at_end"))
