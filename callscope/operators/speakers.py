"""Staff detection and talk-time balance.

Sentences are reduced to one row per (call, speaker) with summed seconds
before anything is joined: map-side aggregation collapses the largest
table, and a staff member who speaks a tenth of all sentences becomes one
row per call they join.  Those reduced rows are then joined to calls (by
call key) and to the staff set (by name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.config import DEFAULT_CONFIG
from callscope.functions.columns import duration_seconds, empty_if_null, strip_outer


def speaker_seconds(sentences: DataFrame, start: str = "time", end: str = "end_time",
                    call: str = "folder_id", speaker: str = "speaker_name") -> DataFrame:
    """Per (call, speaker): summed durations (repeats counted; null durations add
    nothing) and the number of rows.  Null speakers are kept as their own group."""
    return (sentences.select(F.col(call).alias("meeting_id"), F.col(speaker).alias("speaker_name"),
                             duration_seconds(start, end).alias("_d"))
            .groupBy("meeting_id", "speaker_name")
            .agg(F.coalesce(F.sum("_d"), F.lit(0.0)).alias("seconds"), F.count(F.lit(1)).alias("n_rows")))


def staff_speakers(per_speaker: DataFrame, calls: DataFrame) -> DataFrame:
    """Names heard on calls of at least two distinct customer domains, or on
    any internal call.  Only calls in ``calls`` count; null names never do.

    Two hash aggregations: first per (speaker, customer domain), which
    spreads a very busy speaker over their accounts, then per speaker over
    those few rows.
    """
    c = calls.select("meeting_id", "customer_domain", (F.col("call_type") == "internal").cast("int").alias("_int"))
    heard = per_speaker.filter(F.col("speaker_name").isNotNull()).select("meeting_id", "speaker_name").join(
        c, "meeting_id", "inner")
    per_domain = heard.groupBy("speaker_name", "customer_domain").agg(F.max("_int").alias("_int"))
    return (per_domain.groupBy("speaker_name").agg(
        F.count("customer_domain").alias("_n_domains"), F.max("_int").alias("_internal"))
        .filter((F.col("_n_domains") >= 2) | (F.col("_internal") == 1))
        .select("speaker_name"))


SALTS = 16      # keys over which one speaker's calls are spread


def mark_staff(per_speaker: DataFrame, staff: DataFrame) -> DataFrame:
    """Adds ``is_staff``.  A speaker heard on most calls, and rows without a
    name, are spread over ``SALTS`` keys; each staff name is repeated for all."""
    marked = staff.select("speaker_name", F.lit(True).alias("_staff"),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    salted = per_speaker.withColumn("_salt", F.pmod(F.hash("meeting_id"), F.lit(SALTS)))
    return salted.join(marked, ["speaker_name", "_salt"], "left").select(
        *per_speaker.columns, F.coalesce("_staff", F.lit(False)).alias("is_staff"))


def call_talk_totals(per_speaker: DataFrame, staff: DataFrame) -> DataFrame:
    """Per call: staff seconds and total seconds."""
    return (mark_staff(per_speaker, staff).groupBy("meeting_id").agg(
        F.sum(F.when(F.col("is_staff"), F.col("seconds")).otherwise(0.0)).alias("staff_seconds"),
        F.sum("seconds").alias("talk_seconds_total")))


def _share_and_flag(threshold: float):
    share = F.when(F.col("talk_seconds_total") > 0, F.col("staff_seconds") / F.col("talk_seconds_total"))
    low = 1.0 - float(threshold)
    flag = F.coalesce((F.col("staff_share") > F.lit(float(threshold))) | (F.col("staff_share") < F.lit(low)),
                      F.lit(False))
    return share, flag


def talk_time_balance(per_speaker: DataFrame, staff: DataFrame, themed_calls: DataFrame,
                      threshold: float = 0.6) -> DataFrame:
    """One row per customer-facing (not internal) call, even without speech:
    staff share of talk time and whether it is outside [1 - t, t]."""
    facing = themed_calls.filter(F.col("call_type") != "internal").select(
        "meeting_id", "title", "call_type", "customer_domain", "theme")
    share, flag = _share_and_flag(threshold)
    return (facing.join(call_talk_totals(per_speaker, staff), "meeting_id", "left")
            .withColumn("staff_share", share)
            .withColumn("flag_imbalanced", flag)
            .select("meeting_id", "title", "call_type", "customer_domain", "theme", "staff_share",
                    "talk_seconds_total", "flag_imbalanced"))


def staff_talk_share(per_speaker: DataFrame, staff: DataFrame, calls: DataFrame) -> DataFrame:
    """Per staff member and customer-facing call: their seconds and share."""
    facing = calls.filter(F.col("call_type") != "internal").select("meeting_id")
    totals = per_speaker.groupBy("meeting_id").agg(F.sum("seconds").alias("_total"))
    mine = per_speaker.join(staff, "speaker_name", "left_semi")
    return (mine.join(facing, "meeting_id", "left_semi").join(totals, "meeting_id", "inner")
            .select("meeting_id", "speaker_name", "seconds",
                    F.when(F.col("_total") > 0, F.col("seconds") / F.col("_total")).alias("share")))


def turn_talk_time_balance(turn_seconds: DataFrame, staff: DataFrame, calls: DataFrame,
                           threshold: float = 0.6) -> DataFrame:
    """Talk-time balance from timed speaker turns: customer-facing calls with
    at least one turn row."""
    facing = calls.filter(F.col("call_type") != "internal").select("meeting_id", "customer_domain")
    share, flag = _share_and_flag(threshold)
    return (facing.join(call_talk_totals(turn_seconds, staff), "meeting_id", "inner")
            .withColumn("staff_share", share)
            .withColumn("flag_imbalanced", flag)
            .select("meeting_id", "customer_domain", "staff_share", "talk_seconds_total", "flag_imbalanced"))


def talk_time_extremes(balance: DataFrame, n: int = 5) -> DataFrame:
    """The n most staff-led and n most customer-led calls, ranked."""
    from pyspark.sql import Window
    scored = balance.filter(F.col("staff_share").isNotNull()).select("meeting_id", "staff_share")
    hi_order = [F.desc("staff_share"), F.asc("meeting_id")]
    lo_order = [F.asc("staff_share"), F.asc("meeting_id")]
    staff_led = scored.orderBy(*hi_order).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*hi_order))).withColumn("side", F.lit("staff_led"))
    customer_led = scored.orderBy(*lo_order).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*lo_order))).withColumn("side", F.lit("customer_led"))
    return staff_led.unionByName(customer_led).select(
        "side", F.col("rank").cast("int").alias("rank"), "meeting_id", "staff_share")


def approx_share_deciles(balance: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of staff share; rank error at most n / accuracy."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = balance.filter(F.col("staff_share").isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("staff_share", probs, accuracy).alias("_q"))
    return (q.filter(F.col("_n") > 0)
            .select(F.posexplode("_q").alias("_i", "value"))
            .select(F.round((F.col("_i") + 1) / 10.0, 1).alias("p"), "value"))


def approx_distinct_speakers(sentences: DataFrame, calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct speakers per call type and overall (call_type null).

    Each call's speakers are folded into a mergeable HLL sketch first, so the
    sentences never shuffle; sketches are then unioned per call type and over
    all calls.  lgConfigK 14 gives about 0.8% relative standard error.

    One rollup over call type gives both the per-type unions and the grand
    total in a single pass; ``grouping`` tells the total row from the group
    of folders that are not calls (whose type is also null), which is dropped.
    Call types without a named speaker, and a corpus without any, have 0.
    """
    per_call = (sentences.filter(F.col("speaker_name").isNotNull()).groupBy("folder_id")
                .agg(F.hll_sketch_agg("speaker_name", lg_config_k).alias("_s")))
    typed = per_call.join(calls.select(F.col("meeting_id").alias("folder_id"), "call_type"), "folder_id", "left")
    unions = typed.rollup("call_type").agg(F.hll_union_agg("_s").alias("_u"), F.grouping("call_type").alias("_total"))
    found = unions.filter((F.col("_total") == 1) | F.col("call_type").isNotNull()).select(
        F.col("call_type").alias("_type"), F.hll_sketch_estimate("_u").alias("_n"))
    wanted = calls.filter(F.col("call_type").isNotNull()).select("call_type").distinct().unionByName(
        calls.agg(F.max(F.lit(None).cast("string")).alias("call_type")))
    return wanted.join(found, F.col("call_type").eqNullSafe(F.col("_type")), "left").select(
        "call_type", F.coalesce("_n", F.lit(0)).cast("long").alias("n_speakers_approx"))


def speaker_map_coverage(sentences: DataFrame, speaker_meta: DataFrame) -> DataFrame:
    """Per call with a transcript: how many distinct transcript speakers the
    call's speaker map names, and which ones it misses.

    Names are compared with outer white space removed and case folded, so
    spelling variants of a mapped name count as mapped; ``unmapped`` lists the
    missing names as folded, sorted.  Spoken names, mapped names and one
    marker per speaker map are unioned and aggregated twice, per (call, name)
    and then per call, so each input is read once and nothing is joined;
    sentences are map-side combined to distinct names first, so a very busy
    speaker is one row per call.
    """
    spoken = sentences.filter(F.col("speaker_name").isNotNull()).select(
        F.col("folder_id").alias("meeting_id"), _fold(F.col("speaker_name")).alias("name"),
        F.lit(1).alias("_s"), F.lit(0).alias("_m"), F.lit(0).alias("_h"))
    entry = "struct<name:string,_s:int,_m:int,_h:int>"
    names = F.transform(F.filter(F.coalesce(F.map_values("speakers"), F.array().cast("array<string>")),
                                 lambda v: v.isNotNull()),
                        lambda v: F.struct(_fold(v).alias("name"), F.lit(0).alias("_s"), F.lit(1).alias("_m"),
                                           F.lit(0).alias("_h")))
    marker = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(0).alias("_s"), F.lit(0).alias("_m"),
                              F.lit(1).alias("_h")))
    meta = speaker_meta.select(F.col("folder_id").alias("meeting_id"),
                               F.explode(F.concat(names.cast(f"array<{entry}>"), marker.cast(f"array<{entry}>")))
                               .alias("_e")).select("meeting_id", "_e.*")
    per_name = (spoken.unionByName(meta).groupBy("meeting_id", "name")
                .agg(F.max("_s").alias("_s"), F.max("_m").alias("_m"), F.max("_h").alias("_h")))
    spoke, mapped = F.col("_s") == 1, F.col("_m") == 1
    per_call = per_name.groupBy("meeting_id").agg(
        F.max("_h").alias("_h"),
        F.count(F.when(spoke, 1)).alias("n_speakers"),
        F.count(F.when(spoke & mapped, 1)).alias("n_mapped"),
        F.array_sort(F.collect_list(F.when(spoke & ~mapped, F.col("name")))).alias("unmapped"))
    return (per_call.filter(F.col("n_speakers") > 0)
            .select("meeting_id", (F.col("_h") == 1).alias("has_speaker_map"), "n_speakers", "n_mapped",
                    (F.col("n_mapped") / F.col("n_speakers")).alias("coverage"), "unmapped"))


def _fold(name):
    return F.lower(strip_outer(name))


def _name_key(parts: Column) -> Column:
    """Last part of a name and the first letter of its first part; null without one."""
    kept = F.filter(F.transform(parts, lambda p: F.regexp_replace(F.lower(p), "[^a-z]", "")), lambda p: p != "")
    return F.when(F.size(kept) > 0, F.concat(F.element_at(kept, -1), F.lit(" "), F.substring(F.get(kept, F.lit(0)), 1, 1)))


def staff_check(sentences: DataFrame, info: DataFrame, calls: DataFrame, staff: DataFrame,
                company_domain: str = DEFAULT_CONFIG.company_domain) -> DataFrame:
    """Per speaker: calls heard on, calls where an address of the company or of a
    customer fits the name, and whether that contradicts the inferred staff list."""
    def keys(own: bool) -> Column:
        addresses = F.filter(F.concat(empty_if_null("all_emails"), empty_if_null("invitees")), lambda a: F.contains(a, F.lit("@")))
        fitting = F.filter(addresses, lambda a: (F.lower(F.substring_index(a, "@", -1)) == company_domain) == own)
        return F.transform(fitting, lambda a: _name_key(F.split(F.regexp_replace(a, "(?s)@[^@]*$", ""), "[.]")))

    known = info.select(F.col("folder_id").alias("meeting_id"), keys(True).alias("ours"), keys(False).alias("theirs")).join(
        calls.select("meeting_id"), "meeting_id")
    heard = sentences.filter("speaker_name IS NOT NULL").select(F.col("folder_id").alias("meeting_id"), "speaker_name").distinct()
    name = _name_key(F.split("speaker_name", r"\s+"))

    def fits(addresses: str) -> Column:
        return F.coalesce(F.array_contains(F.array_compact(addresses), F.col("name")), F.lit(False))

    counted = heard.join(known, "meeting_id").withColumn("name", name).groupBy("speaker_name").agg(
        F.count("*").alias("n_calls"), F.count_if(fits("ours")).alias("n_staff_calls"), F.count_if(fits("theirs")).alias("n_customer_calls"))
    inferred = F.coalesce("inferred", F.lit(False))
    return counted.join(staff.select("speaker_name", F.lit(True).alias("inferred")), "speaker_name", "left").select(
        "speaker_name", "n_calls", "n_staff_calls", "n_customer_calls", inferred.alias("inferred_staff"),
        F.when(inferred, (F.col("n_staff_calls") == 0) & (F.col("n_customer_calls") > 0)).otherwise(F.col("n_staff_calls") > 0).alias("contradicted"))
