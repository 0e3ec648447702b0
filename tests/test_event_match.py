"""Matching events with requests, against a comparison of every pair, and repairing the event history by it."""

import math
from collections import Counter

from tests import plain as P
from voxlake.operators import event_match as M
from voxlake.operators import requests as RQ
from voxlake.plans import request_reports as R


def test_matches_on_the_tables(spark, root):
    requests = spark.read.parquet(f"{root}/speech_requests.parquet")
    results = spark.read.parquet(f"{root}/synth_results.parquet")
    by_text = {}
    ok = P.rows(RQ.outcomes(requests, results).filter("reason = 'ok'").withColumn("took", RQ.processing_time()))
    for r in ok:
        by_text.setdefault((r["text"], r["took"]), []).append((r["request_key"], r["finished_at"].timestamp()))
    want, seen = Counter(), set()
    for file, event in P.events(P.rows(spark.read.parquet(f"{root}/request_event_files.parquet"))):
        at, took = P.num(event.get("timestamp")), P.num(event.get("processing_time"))
        keys = [] if at is None or took is None else [
            k for k, end in by_text.get((P.string(event.get("text")), took), []) if 0 <= math.floor((at - end) * 1e6 + 0.5) <= 5e6]
        seen |= set(keys)
        for key in keys or [None]:
            want[key, file["folder"], file["file_name"], "matched" if keys else "no_outcome"] += 1
    want.update((r["request_key"], None, None, "never_logged") for r in ok if r["request_key"] not in seen)
    assert Counter(map(tuple, R.event_request_match(spark, root).collect())) == want
    assert {s for *_, s in want} == {"matched", "never_logged", "no_outcome"}


def test_bounds_copies_and_missing_fields(spark):
    asked = spark.createDataFrame([(1, "a", 1.5, 4_999_999), (2, "a", 1.5, 9_000_000), (3, "b", 0.1, 0)],
                                  "request_key long, content string, took double, ended long")
    logged = spark.createDataFrame(
        [("f", "early", "a", 1.5, 4_999_998), ("f", "first", "a", 1.5, 4_999_999), ("f", "copy", "a", 1.5, 4_999_999),
         ("f", "both", "a", 1.5, 9_999_999), ("f", "late", "a", 1.5, 14_000_001), ("f", "other", "a", 1.25, 9_000_000),
         ("f", "no text", None, 0.1, 1), ("f", "no time", "b", 0.1, None)],
        "folder string, file_name string, content string, took double, logged long")
    pairs = M.matches(asked, logged)
    assert sorted((r.request_key, r.file_name) for r in pairs.collect()) == [(1, "both"), (1, "copy"), (1, "first"), (2, "both")]
    result = M.with_unmatched(pairs, asked, logged)
    assert M.match_counts(result).first().asDict() == {"ok_outcomes": 3, "never_logged": 1, "events": 8, "no_outcome": 5}


def test_repaired_history_on_the_tables(spark, root):
    history = P.rows(R.repair_event_history(spark, root))
    copies = {}
    for file, event in P.events(P.rows(spark.read.parquet(f"{root}/request_event_files.parquet"))):
        fields = P.string(event.get("text")), P.num(event.get("processing_time")), P.num(event.get("timestamp"))
        if None not in fields:
            place = file["written_at"], file["file_name"], file["folder"]
            copies[file["body"]] = min((place, (fields[2], fields[0])), copies.get(file["body"], (place, ())), key=lambda c: c[0])
    want = Counter((folder, name, *event) for (_, name, folder), event in copies.values())
    assert Counter((r["folder"], r["file_name"], r["timestamp"], r["text"]) for r in history if r["origin"] == "logged") == want
    lost = {r.request_key for r in R.event_request_match(spark, root).filter("status = 'never_logged'").collect()}
    rebuilt = {r["request_key"]: (r["timestamp"], r["text"]) for r in history if r["origin"] == "rebuilt"}
    assert set(rebuilt) == lost and len(history) == sum(want.values()) + len(lost)
    built = {r.request_key: (r.timestamp, r.text) for r in R.request_events(spark, root).collect()}
    assert rebuilt == {k: built[k] for k in lost}


def test_a_repaired_history_needs_no_repair(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ok = RQ.outcomes(spark.read.parquet(f"{root}/speech_requests.parquet"),
                     spark.read.parquet(f"{root}/synth_results.parquet")).filter("reason = 'ok'")
    none = spark.createDataFrame([], "request_key long")
    unlogged = spark.createDataFrame([], "folder string, file_name string, written_at timestamp, body_hash string, "
                                         "text string, processing_time double, timestamp double")
    rebuilt = M.repaired_history(unlogged, ok, none)
    pairs = M.matches(M.request_side(ok), M.event_side(rebuilt))
    assert ok.count() and not ok.join(pairs, "request_key", "left_anti").count()
