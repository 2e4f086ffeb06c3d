"""Approximate and keyed-merge jobs against brute-force versions on corpora."""

import math
import os

import numpy as np
import pytest

from callscope.plans import records, speakers
from callscope.sources.tables import read_table


@pytest.mark.parametrize("corpus", ["sf0.01", "odd"])
def test_approx_distinct_speakers_within_five_percent(spark, data_dir, corpus):
    root = os.path.join(data_dir, corpus)
    got = {r.call_type: r.n_speakers_approx for r in speakers.approx_distinct_speakers(spark, root).collect()}
    u = read_table(spark, root, "utterances").toPandas()
    calls = {r.meeting_id: r.call_type for r in
             speakers.calls(spark, root).select("meeting_id", "call_type").collect()}
    u["call_type"] = u.folder_id.map(calls)
    assert got[None] == pytest.approx(u.speaker_name.dropna().nunique(), rel=0.05)
    for t, n in u.dropna(subset=["speaker_name", "call_type"]).groupby("call_type").speaker_name.nunique().items():
        assert got[t] == pytest.approx(n, rel=0.05)


def test_approx_deciles_rank_within_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    shares = np.sort([r.staff_share for r in speakers.talk_time_balance(spark, root).collect()
                      if r.staff_share is not None])
    n = len(shares)
    rows = speakers.approx_talk_share_quantiles(spark, root).collect()
    assert [r.p for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        lo = np.searchsorted(shares, r.value, side="left") + 1
        hi = np.searchsorted(shares, r.value, side="right")
        target = math.ceil(r.p * n)
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_merged_sentences_one_whole_copy_per_key(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    merged = records.merge_sentences(spark, root).toPandas()
    u = read_table(spark, root, "utterances").toPandas()
    assert len(merged) == len(u.drop_duplicates(["folder_id", "idx"]))
    assert not merged.duplicated(["meeting_id", "index"]).any()
    copies = set(map(tuple, u.astype(str).values.tolist()))
    cols = ["meeting_id", "index", "speaker_name", "sentence", "sentiment_type", "time", "end_time", "confidence"]
    assert all(tuple(r) in copies for r in merged[cols].astype(str).values.tolist())


def test_call_types_without_speakers_are_listed(spark):
    from callscope.operators.speakers import approx_distinct_speakers

    calls = spark.createDataFrame([("a", "support"), ("b", "internal")], "meeting_id string, call_type string")
    heard = spark.createDataFrame([("a", "Ann"), ("a", "Bo"), ("b", None), ("x", "Cy")], "folder_id string, speaker_name string")
    got = {r.call_type: r.n_speakers_approx for r in approx_distinct_speakers(heard, calls).collect()}
    assert got == {"support": 2, "internal": 0, None: 3}
    none = {r.call_type: r.n_speakers_approx for r in approx_distinct_speakers(heard.filter("false"), calls).collect()}
    assert none == {"support": 0, "internal": 0, None: 0}


def test_attendance_keeps_unknown_keys(spark, data_dir):
    from callscope.session import run_dir

    root = run_dir(spark, "test-attendance")
    events = read_table(spark, os.path.join(data_dir, "sf0.001"), "attendance").selectExpr("*", "'web' AS platform")
    events.write.parquet(f"{root}/attendance.parquet")
    got = records.load_attendance(spark, root)
    assert got.columns[-1] == "platform" and got.filter("platform = 'web'").count() == events.count()
