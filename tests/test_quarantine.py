from datetime import datetime

from callscope.operators.quality import call_record_problems, quarantined_rows
from callscope.sources.schemas import CALL_SUMMARIES, MEETING_INFO


def test_bad_records_are_kept_whole_with_their_problems(spark):
    # Made-up calls: A is sound, B has neither title nor start, C has a summary only.
    def info(folder, title, start):
        return {"folder_id": folder, "title": title, "start_time": start, "all_emails": ["a@x.example"], "host": "h-" + folder}

    calls = spark.createDataFrame([info("A", "Sync", datetime(2026, 3, 1)), info("B", None, None)], MEETING_INFO)
    summaries = spark.createDataFrame([{"folder_id": f, "summary": "s-" + f, "overall_sentiment": "positive",
                                        "sentiment_score": 4.0} for f in "ABC"], CALL_SUMMARIES)
    problems = call_record_problems(calls, summaries)
    kept = quarantined_rows(calls, problems).collect()
    assert [(r["folder_id"], r["host"], r["problems"]) for r in kept] == [("B", "h-B", ["null_start_time", "null_title"])]
    kept = quarantined_rows(summaries, problems).orderBy("folder_id").collect()
    assert [(r["folder_id"], r["summary"], r["problems"]) for r in kept] == [
        ("B", "s-B", ["null_start_time", "null_title"]), ("C", "s-C", ["missing_info"])]
