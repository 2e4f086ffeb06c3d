"""Call folders that arrive in several deliveries.  The files are made up for the test."""

import json

from callscope.sources import deliveries


def add(landing, call, **files):
    (landing / call).mkdir(parents=True)
    for name, content in files.items():
        text = content if isinstance(content, str) else json.dumps(content, indent=1)
        (landing / call / f"{name.replace('_', '-')}.json").write_text(text)


def test_each_folder_is_read_once(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    add(landing, "a b+c", meeting_info={"title": "First", "duration": 3.5}, summary={"topics": ["x"], "sentimentScore": 2.0},
        transcript={"data": [{"index": 0, "sentence": "Hello."}, {"index": 1, "sentence": None}]},
        events=[{"participantName": "Ann", "type": "Join", "badge": "blue", "none": None}, {"type": "Leave", "seat": {"row": 4}}])
    deliveries.ingest(spark, str(landing), out)
    first = {t: deliveries.delivered(spark, out, t).collect() for t in ("meeting_info", "call_summaries", "utterances", "attendance")}
    assert [(r.folder_id, r.title, r.duration) for r in first["meeting_info"]] == [("a b+c", "First", 3.5)]
    assert sorted(r.idx for r in first["utterances"]) == [0, 1]
    assert [(r.participant_name, r.type, r.other_keys) for r in sorted(first["attendance"], key=lambda r: r.type)] == [
        ("Ann", "Join", {"badge": "blue"}), (None, "Leave", {"seat": '{"row":4}'})]

    # The first delivery is changed where it lies, which a second reading would show.
    (landing / "a b+c" / "events.json").unlink()
    add(landing, "second", meeting_info='{"title": "cut o', events=[{"type": "Join"}])
    deliveries.ingest(spark, str(landing), out)
    deliveries.ingest(spark, str(landing), out)
    assert sorted((r.folder_id, r.batch) for r in deliveries.delivered(spark, out, "attendance").collect()) == [
        ("a b+c", 0), ("a b+c", 0), ("second", 1)]
    assert [(r.folder_id, r.file) for r in deliveries.delivered(spark, out, "quarantine").collect()] == [("second", "meeting-info.json")]
    assert deliveries.delivered(spark, out, "meeting_info").count() == 1


def test_many_small_files_make_few_table_files(spark, tmp_path):
    """Made-up calls; the files of a table do not grow in number with those delivered."""
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for i in range(200):
        add(landing, f"call{i}", meeting_info={"title": f"Call {i}"})
    deliveries.ingest(spark, str(landing), out)
    assert len(list((tmp_path / "out" / "tables" / "meeting_info").glob("batch=*/*.parquet"))) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert deliveries.delivered(spark, out, "meeting_info").count() == 200
