"""Jobs that write: loading, compaction, the request job, synthesis and the writers."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import plain as P
from voxlake.operators import synthesis as SY
from voxlake.plans import request_job
from voxlake.plans import request_reports as R
from voxlake.sources.event_files import read_event_folder


def test_read_event_folder_round_trip(spark, tmp_path):
    folder = tmp_path / "srv" / "web-0" / "events"
    folder.mkdir(parents=True)
    # Made-up event files for the test, including bad ones.
    good = {"timestamp": 1704067207.25, "request_id": "a" * 32, "text": "The train leaves at noon.",
            "length": 25, "speed": 1.0}
    (folder / ("1" * 32 + ".json")).write_text(json.dumps(good))
    (folder / ("2" * 32 + ".json")).write_text(json.dumps(good, indent=2) + "\n")
    (folder / ("3" * 32 + ".json")).write_text('{"timestamp": 17040')
    (folder / ("4" * 32 + ".json")).write_text("[" + json.dumps(good) + "]")
    (folder / ("5" * 32 + ".json.tmp")).write_text(json.dumps(good))
    (folder / ("6" * 32 + ".json")).write_text(" \n")
    (folder / ("7" * 32 + ".json")).write_text("")
    files = read_event_folder(spark, str(tmp_path / "srv"))
    reasons = {r["file_name"][:1]: P.rejection(r) for r in P.rows(files)}
    assert reasons == {"1": None, "2": None, "3": "unparseable", "4": "not_object", "5": "name", "6": "empty", "7": "empty"}
    assert all(r["folder"] == "web-0/events" for r in P.rows(files))
    assert read_event_folder(spark, str(tmp_path / "missing")).count() == 0


def day_totals(spark, out):
    return sorted(map(tuple, request_job.daily_totals(spark, out).collect()))


def test_request_batches_add_up_and_repeat_nothing(spark, root, tmp_path):
    requests = spark.read.parquet(f"{root}/speech_requests.parquet")
    results = spark.read.parquet(f"{root}/synth_results.parquet")
    daily, whole = str(tmp_path / "daily"), str(tmp_path / "whole")
    request_job.process_days(spark, requests, results, daily, runs=4)
    request_job.process_batch(spark, requests, results, whole)
    assert day_totals(spark, daily) == day_totals(spark, whole)
    files = {f for _, _, names in os.walk(daily) for f in names if f == "_COMPLETE"}
    request_job.process_days(spark, requests, results, daily, runs=2)
    assert day_totals(spark, daily) == day_totals(spark, whole)
    assert files == {f for _, _, names in os.walk(daily) for f in names if f == "_COMPLETE"}
    first = {}
    for r in P.rows(requests):
        first[r["request_key"]] = min(first.get(r["request_key"], r["received_at"]), r["received_at"])
    outcomes = {r["request_key"]: r for r in P.rows(request_job.stored(spark, daily, "outcomes"))}
    assert {k: r["received_at"] for k, r in outcomes.items()} == first
    ok = {k for k, r in outcomes.items() if r["reason"] == "ok"}
    for table in ("events", "audio"):
        assert sorted(r["request_key"] for r in P.rows(request_job.stored(spark, daily, table))) == sorted(ok)
    days = {}
    for key, at in first.items():
        days.setdefault(at.date(), []).append(key)
    assert day_totals(spark, daily) == sorted(
        (day, len(keys), *[len(ok & set(keys))] * 3, sum(outcomes[k]["audio_bytes"] for k in ok & set(keys)))
        for day, keys in days.items())


def one_request(spark, text, at):
    rows = [(7, at, "1.1.1.1", "x", json.dumps({"text": text}))]
    frame = spark.createDataFrame(rows, "request_key long, received_at string, client_ip string, user_agent string, payload string")
    return frame.withColumn("received_at", F.to_timestamp("received_at"))


def test_resent_and_late_requests(spark, tmp_path):
    results = spark.sql("SELECT 7L request_key, 1 attempt, timestamp'2026-03-01 10:00:00' started_at, "
                        "timestamp'2026-03-01 10:00:01' finished_at, 5000L audio_bytes, CAST(NULL AS string) error")
    out = str(tmp_path / "out")

    def texts():
        return [(r["request_key"], r["text"]) for table in ("outcomes", "events") for r in P.rows(request_job.stored(spark, out, table))]

    assert request_job.process_batch(spark, one_request(spark, "first", "2026-03-02 10:00:00.000001"), results, out) == 1
    assert request_job.process_batch(spark, one_request(spark, "second", "2026-03-03 10:00:00"), results, out) == 0
    assert texts() == [(7, "first")] * 2
    # A delivery found later, but made earlier, takes the place of the stored one.
    assert request_job.process_batch(spark, one_request(spark, "earlier", "2026-03-01 10:00:00.000002"), results, out) == 1
    assert texts() == [(7, "earlier")] * 2
    assert [r[1:5] for r in day_totals(spark, out)] == [(1, 1, 1, 1)]


def test_events_are_json_with_all_fields(spark, root):
    events = R.request_events(spark, root)
    line = json.loads(spark.read.text(events.inputFiles()).first()[0])
    assert set(line) == {*events.columns, "received_at"}


def _double():
    """A made-up synthesizer for the test: fails on one text, returns tiny audio for another."""
    def synth(text, voice, language, emotion, speed, pitch, volume):
        if "boom" in text:
            raise RuntimeError("synthesizer crashed")
        if "tiny" in text:
            return b"x" * 10
        return (text * 20).encode()
    return synth


def test_synthesize_batch_turns_failures_into_rows(spark, tmp_path):
    rows = [(1, "hello there! 😊", "female", "en", "happy", 1.0, 1.0, 100),
            (2, "boom goes the text", "male", "en", "sad", 1.0, 1.0, 100),
            (3, "tiny", "male", "en", "calm", 1.0, 1.0, 100)]
    df = spark.createDataFrame(rows, ", ".join(
        ["request_key long", "spoken_text string", "voice string", "language string", "emotion string",
         "speed double", "pitch double", "volume int"]))
    got = {r["request_key"]: r for r in P.rows(SY.synthesize_batch(df, _double, "mp3", partitions=2))}
    assert got[1]["error"] is None and got[1]["size_bytes"] == len(("hello there! 😊" * 20).encode())
    assert got[2]["error"].startswith("RuntimeError") and got[2]["audio"] is None
    assert got[1]["asset_name"].startswith("tts_") and got[1]["asset_name"].endswith(".mp3")
    stored = SY.store_audio_assets(SY.synthesize_batch(df, _double, partitions=2), str(tmp_path / "a"))
    assert [r["asset_name"] for r in stored.collect()] == [got[1]["asset_name"]]


def test_valid_requests_only_passes_validation(spark, root):
    reqs = spark.read.parquet(f"{root}/speech_requests.parquet")
    valid = SY.valid_requests(reqs)
    outcomes = R.synthesize_requests(spark, root)
    bad = outcomes.filter(F.col("reason").isin("bad_payload", "bad_number", "empty_text"))
    assert valid.join(bad, "request_key", "left_semi").count() == 0
    assert valid.count() + bad.count() == outcomes.count()


@pytest.mark.parametrize("name", ["a😊", "x" * 3])
def test_code_point_lengths(spark, name):
    from voxlake.functions.text import code_points
    assert spark.range(1).select(code_points(F.lit(name))).first()[0] == len(name)


def test_read_audio_folder_feeds_the_inventory(spark, tmp_path):
    from voxlake.operators.assets import audio_asset_inventory
    from voxlake.sources.audio import read_audio_folder
    folder = tmp_path / "audio"
    folder.mkdir()
    # Made-up audio headers for the test.
    (folder / "tts_00000001.mp3").write_bytes(b"ID3" + b"\x00" * 200)
    (folder / "tts_00000002.wav").write_bytes(b"RIFF" + b"\x00" * 4 + b"WAVE" + b"\x00" * 1100)
    (folder / "tts_00000003.aiff").write_bytes(b"FORM" + b"\x00" * 50)
    got = {r["file_name"]: r for r in P.rows(audio_asset_inventory(read_audio_folder(spark, str(folder))))}
    assert {k: (v["format"], v["size_bytes"], v["valid"], v["size_label"]) for k, v in got.items()} == {
        "tts_00000001.mp3": ("mp3", 203, True, "203 B"),
        "tts_00000002.wav": ("wav", 1112, True, "1.09 KB"),
        "tts_00000003.aiff": ("aiff", 54, False, "54 B")}
    assert read_audio_folder(spark, str(tmp_path / "none")).count() == 0
