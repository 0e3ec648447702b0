"""Extreme numbers, repeated keys, tables stored as folders, and batches that follow each other."""

import json

import pytest

from voxlake.operators.synthesis import store_audio_assets
from voxlake.plans import event_reports, request_job, streams


def event(second, **fields):
    body = {"timestamp": 1772500000.0 + second, "request_id": f"{second:032x}", "text": "hello there", "length": 11,
            "processing_time": 1.0, "speed": 1.0, "pitch": 1.0, "success": True} | fields
    return json.dumps(body)


def write_events(spark, folder, bodies, mode="overwrite"):
    rows = [(f"{k:032x}.json", "srv/web-0/events", None, body) for k, body in enumerate(bodies)]
    spark.createDataFrame(rows, "file_name string, folder string, written_at timestamp, body string").coalesce(
        1).write.mode(mode).parquet(f"{folder}/event_files.parquet")


def test_huge_numbers_count_towards_means(spark, tmp_path):
    write_events(spark, tmp_path, [event(1, processing_time=1e30, speed=1e20), event(2), event(3)])
    root = str(tmp_path)
    assert event_reports.dashboard_report(spark, root).first()["avg_speed"] == pytest.approx(1e20 / 3)
    for row in (event_reports.minute_stats(spark, root).first(), streams.stream_minute_stats(spark, root).first()):
        assert row["avg_processing_time_sec"] == pytest.approx(1e30 / 3)


def test_the_last_of_repeated_keys_counts(spark, tmp_path):
    write_events(spark, tmp_path, [event(1), event(2)[:-1] + ', "speed": 3.0}'])
    report = event_reports.dashboard_report(spark, str(tmp_path)).first()
    assert (report["total_requests"], report["avg_speed"]) == (2, 2.0)


def test_streams_read_tables_of_several_parts(spark, tmp_path):
    write_events(spark, tmp_path, [event(1), event(2)])
    write_events(spark, tmp_path, [event(3), event(4), event(70)], "append")
    counted = streams.stream_minute_counts(spark, str(tmp_path)).collect()
    assert sum(v for r in counted for v in r.asDict().values() if type(v) is int) == 5


def test_batches_of_one_day_add_up(spark, tmp_path):
    def batch(key):
        requests = spark.createDataFrame(
            [(key, "2026-03-02 10:00:00", "1.1.1.1", "x", '{"text": "hello"}')],
            "request_key long, received_at string, client_ip string, user_agent string, payload string")
        results = spark.createDataFrame(
            [(key, 1, "2026-03-02 10:00:01", "2026-03-02 10:00:02", 5000, None)],
            "request_key long, attempt int, started_at string, finished_at string, audio_bytes long, error string")
        return (requests.withColumn("received_at", requests["received_at"].cast("timestamp")),
                results.withColumn("started_at", results["started_at"].cast("timestamp")).withColumn(
                    "finished_at", results["finished_at"].cast("timestamp")))

    out = str(tmp_path / "job")
    # These two keys share an asset name.
    for key in (58510, 111171, 58510):
        request_job.process_batch(spark, *batch(key), out, make_synthesizer=lambda: lambda *a, **k: b"x" * 500)
    for table in ("outcomes", "events", "audio", "clips"):
        assert request_job.stored(spark, out, table).count() == 2


def test_small_clips_are_not_stored(spark, tmp_path):
    clips = spark.createDataFrame([(1, "tts_a.wav", b"x" * 100), (2, "tts_b.wav", b"x" * 101)],
                                  "request_key long, asset_name string, audio binary")
    assert [tuple(r) for r in store_audio_assets(clips, str(tmp_path / "a")).collect()] == [("tts_b.wav", 101)]
