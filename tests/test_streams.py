"""Streaming jobs: results equal the batch rules, and a restart neither loses nor repeats files."""

from collections import Counter, defaultdict

from tests import plain as P
from voxlake.operators.requests import first_deliveries
from voxlake.plans import event_reports, request_reports, streams
from voxlake.sources.event_files import EVENT_FILE_SCHEMA


def test_stream_minute_stats_and_counts(spark, root, tables):
    rows = list(P.stream_rows(tables["event_files"]))
    g = defaultdict(list)
    for o in rows:
        t = P.num(o.get("timestamp"))
        if t is not None:
            g[P.minute_of(t)].append(o)
    got = {r["window_start"]: r for r in P.rows(streams.stream_minute_stats(spark, root))}
    assert set(got) == set(g)
    for m, evs in g.items():
        lens = [P.integer(o.get("length")) for o in evs if P.integer(o.get("length")) is not None]
        assert got[m]["requests_per_minute"] == len(evs)
        assert got[m]["max_text_length"] == (max(lens) if lens else None)
    counts = {r["window_start"]: r["count"] for r in P.rows(streams.stream_minute_counts(spark, root))}
    assert counts == {m: len(v) for m, v in g.items()}


def test_stream_word_frequency_and_lengths(spark, root, tables):
    rows = list(P.stream_rows(tables["event_files"]))
    words = Counter()
    for o in rows:
        t = P.string(o.get("text"))
        if t is not None:
            words.update(tok for tok in t.lower().split(" ") if P.WORD.match(tok))
    got = {r["word"]: r["frequency"] for r in P.rows(streams.stream_word_frequency(spark, root))}
    assert got == dict(words)
    buckets = Counter(None if P.integer(o.get("length")) is None else P.integer(o.get("length")) // 50
                      for o in rows)
    hist = P.rows(streams.stream_length_distribution(spark, root))
    assert {r["length_bucket"]: r["count"] for r in hist} == dict(buckets)
    assert hist[0]["length_bucket"] is None


def test_stream_requests_per_folder(spark, root, tables):
    g = defaultdict(list)
    for f, o in P.events(tables["event_files"]):
        t = P.ts_of(o)
        if t is not None:
            g[(f["folder"], P.minute_of(t))].append(P.num(o.get("processing_time")))
    got = {(r["folder"], r["window_start"]): (r["events"], r["avg_processing_time"])
           for r in P.rows(streams.stream_requests_per_folder(spark, root))}
    assert set(got) == set(g)
    for k, pts in g.items():
        vals = [x for x in pts if x is not None]
        assert got[k][0] == len(pts)
        assert P.is_close(got[k][1], P.mean(vals))


def test_stream_dashboard_equals_batch(spark, root):
    assert P.rows(streams.stream_dashboard(spark, root)) == P.rows(event_reports.dashboard_report(spark, root))


def test_stream_outcome_counts_equals_batch(spark, root):
    o = request_reports.synthesize_requests(spark, root)
    requests = spark.read.parquet(f"{root}/speech_requests.parquet")
    first = {r["request_key"]: r["received_at"] for r in P.rows(first_deliveries(requests))}
    want = Counter((first[r["request_key"]].replace(second=0, microsecond=0), r["reason"]) for r in P.rows(o))
    got = {(r["window_start"], r["reason"]): r["requests"] for r in P.rows(streams.stream_outcome_counts(spark, root))}
    assert got == dict(want)


def test_watermarked_minutes_are_final(spark, tmp_path):
    # Made-up events for the test: the last one is far too late for its minute.
    base = 1772359200
    for number, seconds in enumerate(([5, 65, 70], [3000], [3001], [10])):
        rows = [(f"{number}{s}.json", "f", None, f'{{"timestamp": {base + s}, "length": 3, "processing_time": 1.5}}') for s in seconds]
        spark.createDataFrame(rows, EVENT_FILE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/event_files.parquet")
        got = P.rows(streams.stream_minute_stats_watermarked(spark, str(tmp_path)))
    assert sorted(r["requests_per_minute"] for r in got) == [1, 2]
