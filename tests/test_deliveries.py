"""Repeated deliveries, files cut off midway, erasure, and another company's
settings.  All rows are made up for the tests."""

import json

from callscope.config import CallConfig
from callscope.plans import accounts, records, reports
from callscope.sources.tables import table_path

SENTENCE = "meeting_id string, index long, speaker_name string, sentence string, sentiment_type string, time double, end_time double, confidence double"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    def delivery(*rows):
        return spark.createDataFrame([(m, i, "Ana", text, None, 0.0, 1.0, 0.9) for m, i, text in rows], SENTENCE)

    table = str(tmp_path / "sentences")
    records.merge_sentence_table(spark, table, delivery(*[(f"call{n}", 0, "first") for n in range(20)]))
    second = delivery(("call3", 0, "changed"), ("call3", 1, "new"), ("call3", 1, "new"))
    merged = _rows(records.merge_sentence_table(spark, table, second))
    assert len(merged) == 21 and {r[3] for r in merged if r[0] == "call3"} == {"changed", "new"}
    assert _rows(records.merge_sentence_table(spark, table, second)) == merged

    versions = spark.read.parquet(table + "/merges").groupBy("bucket").count().collect()
    assert sorted(r["count"] for r in versions)[-2:] == [1, 3]      # only the bucket of call3 was written again


def _corpus(spark, root):
    """Three calls: two with a customer, one of the company alone."""
    for name, rows, schema in (
        ("meeting_info", [("a", "Review", ["x@own.test", "y@Client.test"], None), ("b", "Plan", ["x@own.test"], ["z@client.test"]),
                          ("c", "Plan", ["x@own.test"], None)],
         "folder_id string, title string, all_emails array<string>, invitees array<string>"),
        ("call_summaries", [("a", 4.0), ("b", 2.0), ("c", 3.0), ("orphan", 1.0)], "folder_id string, sentiment_score double"),
        ("utterances", [("a", 0), ("a", 0), ("c", 0)], "folder_id string, idx long"),
        ("attendance", [("b", "Join")], "folder_id string, type string"),
        ("speaker_turns", [], "folder_id string, speaker_name string"),
        ("speaker_meta", [("c", {"0": "Ana"})], "folder_id string, speakers map<string,string>"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))


def test_erasure_covers_invitees_and_keeps_the_rest(spark, tmp_path):
    root = str(tmp_path / "corpus")
    _corpus(spark, root)
    counts = {r.table_name: (r.n_removed, r.n_kept) for r in reports.erase_account_job(spark, root, "client.test").collect()}
    assert counts == {"meeting_info": (2, 1), "call_summaries": (2, 2), "utterances": (2, 1), "attendance": (1, 0),
                      "speaker_turns": (0, 0), "speaker_meta": (0, 1)}
    assert all(r.n_removed == 0 for r in reports.erase_account_job(spark, root, "nobody.test").collect())


def test_jobs_take_another_company_domain(spark, tmp_path):
    root = str(tmp_path / "corpus")
    _corpus(spark, root)
    health = accounts.account_health(spark, root, config=CallConfig(company_domain="own.test"))
    assert [r.customer_domain for r in health.collect()] == ["client.test"]
