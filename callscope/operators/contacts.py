"""Who speaks on customer calls: coaching figures for staff, and the contacts of
each customer account.

Sentences meet only the staff of their own call, so a staff member who speaks a
tenth of all sentences never becomes one join key.  Talking over a customer is
found in one pass over each call in time order, without comparing pairs of
sentences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.speakers import mark_staff, staff_talk_share

HOUR = 3_600_000_000    # microseconds


def talk_overs(sentences: DataFrame, staff_in_calls: DataFrame) -> DataFrame:
    """Per (call, staff member): positions at which they begin to speak while a
    customer is speaking, each counted once.  ``staff_in_calls`` holds
    ``(meeting_id, speaker_name)``; every other speaker is a customer."""
    names = staff_in_calls.groupBy("meeting_id").agg(F.collect_set("speaker_name").alias("_staff"))
    spoken = (sentences.filter(F.col("time").isNotNull())
              .select(F.col("folder_id").alias("meeting_id"), "idx", "speaker_name", "time", "end_time")
              .join(names, "meeting_id")
              .withColumn("_is_staff", F.coalesce(F.array_contains("_staff", F.col("speaker_name")), F.lit(False))))
    # At equal times staff come first: a customer who starts at the same moment was not speaking yet.
    earlier = Window.partitionBy("meeting_id").orderBy("time", F.desc("_is_staff")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    customer_until = F.max(F.when(~F.col("_is_staff"), F.col("end_time"))).over(earlier)
    return (spoken.withColumn("_until", customer_until)
            .filter(F.col("_is_staff") & (F.col("_until") > F.col("time")))
            .groupBy("meeting_id", "speaker_name").agg(F.count_distinct("idx").alias("n_talk_overs")))


def staff_coaching(sentences: DataFrame, per_speaker: DataFrame, staff: DataFrame, calls: DataFrame,
                   threshold: float = 0.6) -> DataFrame:
    """Per staff member: customer-facing calls, mean share of talk, calls where
    the share is above ``threshold``, and talk-overs."""
    shares = staff_talk_share(per_speaker, staff, calls)
    overs = talk_overs(sentences, shares.select("meeting_id", "speaker_name"))
    return shares.join(overs, ["meeting_id", "speaker_name"], "left").groupBy("speaker_name").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("share").alias("mean_share"),
        F.count(F.when(F.col("share") > threshold, 1)).alias("n_dominated"),
        F.coalesce(F.sum("n_talk_overs"), F.lit(0)).alias("n_talk_overs"))


def calls_after(calls: DataFrame) -> DataFrame:
    """Per account and start time: how many of the account's calls start later.

    Later calls of the same hour and later hours are counted apart, so no task
    orders more than one hour of an account's calls, or its hours."""
    timed = (calls.filter(F.col("customer_domain").isNotNull() & F.col("start_time").isNotNull())
             .groupBy("customer_domain", "start_time").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_hour", F.floor(F.unix_micros("start_time") / HOUR)))

    def later(rows: DataFrame, keys: list[str], order: str, count: str, name: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.coalesce(F.sum(count).over(w), F.lit(0)))

    hours = later(timed.groupBy("customer_domain", "_hour").agg(F.sum("_n").alias("_h")),
                  ["customer_domain"], "_hour", "_h", "_later_hours")
    within = later(timed, ["customer_domain", "_hour"], "start_time", "_n", "_later")
    return within.join(hours, ["customer_domain", "_hour"]).select(
        "customer_domain", "start_time", (F.col("_later") + F.col("_later_hours")).alias("n_calls_since"))


def account_contacts(per_speaker: DataFrame, staff: DataFrame, calls: DataFrame) -> DataFrame:
    """Per account and named customer speaker: calls, seconds, when they were
    last heard, and how many calls with the account have started since."""
    facing = calls.filter((F.col("call_type") != "internal") & F.col("customer_domain").isNotNull()).select(
        "meeting_id", "customer_domain", "start_time")
    customers = mark_staff(per_speaker.filter(F.col("speaker_name").isNotNull()), staff).filter(~F.col("is_staff"))
    heard = customers.join(facing, "meeting_id").groupBy("customer_domain", "speaker_name").agg(
        F.count(F.lit(1)).alias("n_calls"), F.sum("seconds").alias("seconds"), F.max("start_time").alias("last_heard"))
    since = calls_after(calls).withColumnRenamed("start_time", "last_heard")
    return heard.join(since, ["customer_domain", "last_heard"], "left").select(
        "customer_domain", "speaker_name", "n_calls", "seconds", "last_heard", "n_calls_since")
