"""Streaming ingestion across restarts: no lost or repeated calls."""

import os

from pyspark.sql import functions as F

from callscope.operators.calls import build_calls
from callscope.sources.tables import read_table
from callscope.streaming import ingest as ING


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_ingest_restart_and_weekly(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    info = read_table(spark, root, "meeting_info")
    summ = read_table(spark, root, "call_summaries")
    early = F.substring("folder_id", 26, 1).isin(list("0123456789ABCDEFG"))
    land_i, land_s = str(tmp_path / "in_info"), str(tmp_path / "in_summ")
    table, weekly = str(tmp_path / "calls"), str(tmp_path / "weekly")
    ck_i, ck_w = str(tmp_path / "ck_calls"), str(tmp_path / "ck_weekly")

    # First delivery: info of the early folders, summaries of the late ones.
    _land(info.filter(early), land_i)
    _land(summ.filter(~early), land_s)
    ING.start_call_ingest(spark, land_i, land_s, table, ck_i, columns=ING.STREAM_CALL_COLUMNS).awaitTermination()
    ING.start_weekly_sentiment(spark, table, weekly, ck_w).awaitTermination()
    assert spark.read.parquet(table).count() == 0

    # Second delivery completes every folder; both queries restart from their checkpoints.
    _land(info.filter(~early), land_i)
    _land(summ.filter(early), land_s)
    for _ in range(2):
        ING.start_call_ingest(spark, land_i, land_s, table, ck_i, columns=ING.STREAM_CALL_COLUMNS).awaitTermination()
        ING.start_weekly_sentiment(spark, table, weekly, ck_w).awaitTermination()

    expected = build_calls(info, summ).select(*ING.STREAM_CALL_COLUMNS)
    got = spark.read.parquet(table).select(*ING.STREAM_CALL_COLUMNS)
    assert got.count() == got.select("meeting_id").distinct().count()
    assert _rows(got) == _rows(expected)

    batch_weekly = (expected.filter(F.col("start_time").isNotNull())
                    .groupBy("call_type", F.window("start_time", "7 days", "7 days", "4 days").start.alias("week_start"))
                    .agg(F.count(F.lit(1)).alias("n_calls"), F.avg("sentiment_score").alias("avg_score")))
    cur = {(r.call_type, r.week_start): (r.n_calls, r.avg_score) for r in ING.current_weekly(spark, weekly).collect()}
    exp = {(r.call_type, r.week_start): (r.n_calls, r.avg_score) for r in batch_weekly.collect()}
    assert cur.keys() == exp.keys()
    for k in exp:
        assert cur[k][0] == exp[k][0]
        assert (cur[k][1] is None and exp[k][1] is None) or abs(cur[k][1] - exp[k][1]) < 1e-9
    assert all(k[1].weekday() == 0 and k[1].hour == 0 for k in cur)


def test_stream_full_call_table_equals_batch(spark, data_dir, tmp_path):
    """Every call-table column survives the per-side packing, including
    nested key moments and microsecond timestamps."""
    root = os.path.join(data_dir, "odd")
    info = read_table(spark, root, "meeting_info")
    summ = read_table(spark, root, "call_summaries")
    land_i, land_s = str(tmp_path / "in_info"), str(tmp_path / "in_summ")
    _land(info, land_i)
    _land(summ, land_s)
    table = str(tmp_path / "calls")
    ING.start_call_ingest(spark, land_i, land_s, table, str(tmp_path / "ck")).awaitTermination()
    expected = build_calls(info, summ)
    got = spark.read.parquet(table)
    assert got.columns == expected.columns
    assert got.count() == got.select("meeting_id").distinct().count()
    assert _rows(got) == _rows(expected)


def test_state_function_needs_no_package_on_workers(tmp_path):
    """Workers that cannot import this package can still load the pairing function."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    blob = cloudpickle.dumps(ING.pair_parts)
    code = "import pickle, sys; f = pickle.loads(sys.stdin.buffer.read()); print(f.__name__)"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", code], input=blob, cwd=tmp_path, env=env, capture_output=True,
                         timeout=120)
    assert run.returncode == 0, run.stderr.decode()[-500:]
    assert run.stdout.strip() == b"pair_parts"
