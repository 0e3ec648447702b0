"""Request, audio and log jobs compared with plain-Python versions of their rules."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import plain as P
from voxlake.operators import assets, request_stats
from voxlake.plans import asset_reports as A
from voxlake.plans import log_reports as L
from voxlake.plans import request_reports as R

SUFFIX = {"happy": "! 😊", "sad": "... 😢", "angry": "!! 😠", "calm": ". 😌"}
STATUS = {"bad_payload": 500, "bad_number": 500, "empty_text": 400,
          "synthesis_failed": 500, "no_audio": 500, "ok": 200}


@pytest.fixture(scope="module")
def want_outcomes(tables):
    return P.outcomes(tables["speech_requests"], tables["synth_results"])


def test_synthesize_requests(spark, root, want_outcomes):
    got = {r["request_key"]: r for r in P.rows(R.synthesize_requests(spark, root))}
    assert set(got) == set(want_outcomes)
    for k, o in want_outcomes.items():
        g = got[k]
        assert (g["reason"], g["status"]) == (o["reason"], STATUS[o["reason"]]), k
        if o["reason"] == "ok":
            assert (g["voice"], g["language"], g["emotion"]) == (o["voice"], o["language"], o["emotion"])
            assert (g["speed"], g["pitch"], g["volume"]) == (o["speed"], o["pitch"], o["volume"])
            assert g["spoken_text"] == o["text"] + SUFFIX[o["emotion"]]
            assert g["audio_bytes"] == o["attempt"]["audio_bytes"]
            assert g["audio_url"].startswith("/download/tts_")
        else:
            assert g["spoken_text"] is None and g["voice"] is None and g["audio_url"] is None


def test_request_events(spark, root, want_outcomes):
    got = {r["request_key"]: r for r in P.rows(R.request_events(spark, root))}
    ok = {k: o for k, o in want_outcomes.items() if o["reason"] == "ok"}
    assert set(got) == set(ok)
    for k, o in ok.items():
        g, a = got[k], o["attempt"]
        assert g["text"] == o["text"] and g["length"] == len(o["text"])
        assert g["file_size"] == P.size_label(a["audio_bytes"])
        micros = (a["finished_at"] - a["started_at"]) // P.dt.timedelta(microseconds=1)
        assert g["processing_time"] == P.half_even(Decimal(micros) / 1_000_000, 3)
        assert g["timestamp"] == pytest.approx(a["finished_at"].timestamp(), abs=1e-6)
        assert len(g["request_id"]) == 32 and g["filename"].startswith("tts_") and len(g["filename"]) == 12
        assert g["success"] is True
    ids = [g["request_id"] for g in got.values()]
    assert len(set(ids)) == len(ids)


def test_speech_settings_labels(spark, root, want_outcomes):
    got = {r["request_key"]: r for r in P.rows(R.speech_settings_labels(spark, root))}
    for k, o in want_outcomes.items():
        if o["reason"] != "ok":
            assert k not in got
            continue
        g = got[k]
        assert g["words_per_minute"] == int(200 * o["speed"])
        assert g["pitch_label"] == ("Low" if o["pitch"] < 1 else "High" if o["pitch"] > 1 else "Normal")
        s = repr(o["speed"])
        assert g["speed_label"] == (s[:-2] if s.endswith(".0") else s) + "x"
        assert g["volume_label"] == f"{o['volume']}%" and g["gain"] == o["volume"] / 100
        assert g["voice_label"] == o["voice"].upper()


def test_screen_text(spark, root, tables):
    firsts = P.first_rows(tables["speech_requests"])
    got = {r["request_key"]: r for r in P.rows(R.screen_text(spark, root))}
    assert set(got) == set(firsts)
    for k, r in firsts.items():
        ok, o = P.loads_one(r["payload"])
        text = o.get("text") if ok and isinstance(o, dict) and isinstance(o.get("text"), str) else None
        trimmed = None if text is None else text.strip(P.WS)
        accepted = bool(trimmed)
        legacy = accepted and len(trimmed) <= 500
        assert (got[k]["trimmed_text"], got[k]["accepted"], got[k]["accepted_legacy"]) == \
            (trimmed, accepted, legacy)


def test_failure_reasons_daily(spark, root, want_outcomes):
    c = Counter((o["received_at"].date(), o["reason"]) for o in want_outcomes.values())
    day = Counter(o["received_at"].date() for o in want_outcomes.values())
    got = {(r["day"], r["reason"]): (r["requests"], r["share"])
           for r in P.rows(R.failure_reasons_daily(spark, root))}
    assert got == {k: (n, n / day[k[0]]) for k, n in c.items()}


def test_requests_without_result(spark, root, tables, want_outcomes):
    reported = {r["request_key"] for r in tables["synth_results"]}
    deliveries = Counter(r["request_key"] for r in tables["speech_requests"])
    want = {k: (o["received_at"], deliveries[k], len(o["text"])) for k, o in want_outcomes.items()
            if o["reason"] not in ("bad_payload", "bad_number", "empty_text") and k not in reported}
    got = {r["request_key"]: (r["received_at"], r["deliveries"], r["text_chars"])
           for r in P.rows(R.requests_without_result(spark, root))}
    assert got == want


def test_wasted_synthesis(spark, root, tables, want_outcomes):
    attempts = {(r["request_key"], r["attempt"]): r for r in tables["synth_results"]}
    per = defaultdict(list)
    for (k, _), r in attempts.items():
        per[k].append(r)
    want = {}
    for k, rs in per.items():
        o = want_outcomes.get(k)
        cause = "unknown_request" if o is None else (
            o["reason"] if o["reason"] in ("bad_payload", "bad_number", "empty_text") else None)
        if cause:
            secs = sum((r["finished_at"] - r["started_at"]).total_seconds() for r in rs if r["finished_at"])
            want[k] = (cause, len(rs), secs, sum(r["audio_bytes"] or 0 for r in rs))
    got = {r["request_key"]: (r["cause"], r["attempts"], r["seconds"], r["audio_bytes"])
           for r in P.rows(R.wasted_synthesis(spark, root))}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][:2] == w[:2] and got[k][3] == w[3]
        assert got[k][2] == pytest.approx(w[2], abs=1e-6)


def test_synthesis_error_summary(spark, root, tables):
    attempts = {(r["request_key"], r["attempt"]): r for r in tables["synth_results"]}.values()
    best_ok = defaultdict(lambda: -1)
    for r in attempts:
        if r["error"] is None and r["finished_at"] is not None:
            best_ok[r["request_key"]] = max(best_ok[r["request_key"]], r["attempt"])
    g = defaultdict(list)
    for r in attempts:
        if r["error"] is not None:
            g[r["error"]].append(r)
    want = {e: (len(rs), len({r["request_key"] for r in rs}),
                len({r["request_key"] for r in rs if best_ok[r["request_key"]] > r["attempt"]}),
                min(r["started_at"] for r in rs), max(r["started_at"] for r in rs))
            for e, rs in g.items()}
    got = {r["error"]: (r["attempts"], r["requests"], r["recovered"], r["first_seen"], r["last_seen"])
           for r in P.rows(R.synthesis_error_summary(spark, root))}
    assert got == want


def test_request_retry_summary(spark, root, tables):
    deliveries = Counter(r["request_key"] for r in tables["speech_requests"])
    att = defaultdict(set)
    for r in tables["synth_results"]:
        att[r["request_key"]].add(r["attempt"])
    want = Counter((n, len(att.get(k, ()))) for k, n in deliveries.items())
    got = {(r["deliveries"], r["attempts"]): r["keys"] for r in P.rows(R.request_retry_summary(spark, root))}
    assert got == dict(want)


def test_top_clients_and_volume(spark, root, tables):
    g = defaultdict(list)
    for r in tables["speech_requests"]:
        if r["client_ip"] is not None:
            g[r["client_ip"]].append(r)
    order = sorted(g.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    got = P.rows(R.top_clients(spark, root))
    assert [(r["rank"], r["client_ip"], r["requests"], r["distinct_keys"]) for r in got] == \
        [(i + 1, ip, len(rs), len({x["request_key"] for x in rs})) for i, (ip, rs) in enumerate(order)]
    m = defaultdict(list)
    for r in tables["speech_requests"]:
        m[r["received_at"].replace(second=0, microsecond=0)].append(r)
    want = {k: (len(rs), len({x["request_key"] for x in rs}),
                max((len(x["payload"]) for x in rs if x["payload"] is not None), default=None))
            for k, rs in m.items()}
    got = {r["window_start"]: (r["deliveries"], r["distinct_keys"], r["max_payload_chars"])
           for r in P.rows(R.request_volume_by_minute(spark, root))}
    assert got == want


def test_synthesis_time_by_length(spark, root, want_outcomes):
    g = defaultdict(list)
    for o in want_outcomes.values():
        if o["reason"] == "ok":
            a = o["attempt"]
            g[len(o["text"]) // 50].append((a["finished_at"] - a["started_at"]).total_seconds())
    got = {r["length_bucket"]: r for r in P.rows(R.synthesis_time_by_length(spark, root))}
    assert set(got) == set(g)
    for b, ds in g.items():
        assert got[b]["requests"] == len(ds)
        assert got[b]["avg_seconds"] == pytest.approx(sum(ds) / len(ds))
        assert got[b]["max_seconds"] == pytest.approx(max(ds))


def test_payload_field_usage(spark, root, tables):
    c = Counter()
    for r in tables["speech_requests"]:
        ok, o = P.loads_one(r["payload"])
        if not ok or not isinstance(o, dict):
            c[("", "not_object")] += 1
        else:
            for k, v in o.items():
                c[(k, P.json_type(v))] += 1
    got = {(r["field"], r["json_type"]): r["rows"] for r in P.rows(R.payload_field_usage(spark, root))}
    assert got == dict(c)


def test_approx_distinct_clients_daily(spark, root, tables):
    g = defaultdict(list)
    for r in tables["speech_requests"]:
        g[r["received_at"].date()].append(r["client_ip"])
    for r in P.rows(R.approx_distinct_clients_daily(spark, root)):
        exact = len({x for x in g[r["day"]] if x is not None})
        assert r["deliveries"] == len(g[r["day"]])
        assert abs(r["distinct_clients"] - exact) <= 0.05 * exact


def test_voice_lookup(spark, root, tables):
    cat = []
    for v in sorted(tables["system_voices"], key=lambda v: v["voice_index"]):
        i = v["voice_index"]
        cat.append((i, v["voice_id"] if v["voice_id"] is not None else str(i),
                    v["voice_name"] if v["voice_name"] is not None else f"Voice{i}",
                    "female" if i % 2 == 0 else "male"))
    asked = {"female"}
    for r in tables["speech_requests"]:
        ok, o = P.loads_one(r["payload"])
        if ok and isinstance(o, dict) and isinstance(o.get("voice"), str):
            asked.add(o["voice"])
    want = {}
    for a in asked:
        hit = [c for c in cat if a.lower() in c[3].lower() or a.lower() in c[2].lower()]
        want[a] = hit[0] if hit else next(c for c in cat if c[0] == 0)
    got = {r["requested_voice"]: (r["voice_index"], r["voice_id"], r["voice_name"], r["gender"])
           for r in P.rows(R.voice_lookup(spark, root))}
    assert got == want


def test_audio_inventory_and_storage(spark, root, tables):
    got = {r["file_name"]: r for r in P.rows(A.audio_asset_inventory(spark, root))}
    for f in tables["audio_files"]:
        g, name, head = got[f["file_name"]], f["file_name"], bytes(f["head"])
        stem, ext = (name.rsplit(".", 1) + [""])[:2] if "." in name else (name, "")
        assert (g["stem"], g["extension"]) == (stem, ext)
        assert g["size_label"] == P.size_label(f["size_bytes"]) and g["valid"] == (f["size_bytes"] > 100)
        fmt = ("mp3" if head[:3] == b"ID3" or head[:2] == b"\xff\xfb" else
               "wav" if head[:4] == b"RIFF" and head[8:12] == b"WAVE" else
               "aiff" if head[:4] == b"FORM" else "unknown")
        assert g["format"] == fmt
        assert g["mime_type"] == ("audio/wav" if name.endswith(".wav") else "audio/mpeg")
    days = defaultdict(list)
    for f in tables["audio_files"]:
        days[f["modified_at"].date()].append(f)
    want = {d: (len(fs), sum(f["size_bytes"] for f in fs), sum(f["size_bytes"] <= 100 for f in fs),
                sum(f["file_name"].endswith(".wav") for f in fs), max(f["size_bytes"] for f in fs))
            for d, fs in days.items()}
    got = {r["day"]: (r["files"], r["total_bytes"], r["invalid_files"], r["wav_files"], r["largest_bytes"])
           for r in P.rows(A.audio_storage_daily(spark, root))}
    assert got == want


def test_downloads(spark, root, tables):
    files = {f["file_name"]: f["size_bytes"] for f in tables["audio_files"]}
    got = {r["download_id"]: r for r in P.rows(A.serve_downloads(spark, root))}
    assert len(got) == len(tables["downloads"])
    for d in tables["downloads"]:
        g, name = got[d["download_id"]], d["file_name"]
        found = name in files
        assert (g["found"], g["status"], g["size_bytes"]) == (found, 200 if found else 404, files.get(name))
    c = Counter(d["file_name"] for d in tables["downloads"])
    order = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = P.rows(A.top_downloaded_files(spark, root))
    assert [(r["rank"], r["file_name"], r["requests"], r["found"], r["size_bytes"]) for r in got] == \
        [(i + 1, n, k, n in files, files.get(n)) for i, (n, k) in enumerate(order)]


def test_legacy_log_report_and_duplicates(spark, root, tables):
    lines = sorted(tables["event_log"], key=lambda r: r["line_no"])
    kept = [r for r in lines if r["line"].strip(P.WS) != ""]
    evs = [(r, json.loads(r["line"])) for r in kept]
    got = P.rows(L.legacy_log_report(spark, root))
    lens = [P.integer(o.get("length")) for _, o in evs if P.integer(o.get("length")) is not None]
    avg = P.half_even(Decimal(sum(lens)) / len(lens), 2) if lens else 0.0
    tail = evs[-10:]
    assert [(g["position"], g["line_no"], g["request_id"]) for g in got] == \
        [(i + 1, r["line_no"], o.get("request_id")) for i, (r, o) in enumerate(tail)]
    assert all(g["total_requests"] == len(evs) and g["avg_text_length"] == avg for g in got)
    want = [(b["line_no"], a["line_no"], json.loads(b["line"]).get("request_id"))
            for a, b in zip(kept, kept[1:]) if a["line"] == b["line"]]
    got = sorted((r["line_no"], r["previous_line_no"], r["request_id"])
                 for r in P.rows(L.log_duplicates(spark, root)))
    assert got == sorted(want)


def test_voice_usage_by_language(spark, root, tables, want_outcomes):
    from collections import Counter
    cat = {}
    for v in tables["system_voices"]:
        i = v["voice_index"]
        cat[i] = (v["voice_name"] if v["voice_name"] is not None else f"Voice{i}",
                  "female" if i % 2 == 0 else "male")

    def resolve(name):
        hits = [i for i in sorted(cat) if name.lower() in cat[i][1] or name.lower() in cat[i][0].lower()]
        return hits[0] if hits else 0

    want = Counter((o["language"], o["voice"]) for o in want_outcomes.values() if o["reason"] == "ok")
    got = {(r["language"], r["requested_voice"]): (r["voice_index"], r["requests"])
           for r in P.rows(R.voice_usage_by_language(spark, root))}
    assert got == {k: (resolve(k[1]), n) for k, n in want.items()}


def most_at_once(attempts):
    """Peak, first moment of the peak, starts and busy seconds of each hour, by trying every start."""
    hour = dt.timedelta(hours=1)
    hours = defaultdict(list)
    for start, end in attempts:
        at = start.replace(minute=0, second=0, microsecond=0)
        while at < end:
            hours[at].append((start, end))
            at += hour
    out = {}
    for at, runs in hours.items():
        moments = sorted({max(at, s) for s, _ in runs})
        counts = [sum(s <= m < e for s, e in runs) for m in moments]
        busy = sum(((min(e, at + hour) - max(s, at)) / dt.timedelta(microseconds=1) for s, e in runs))
        out[at] = (max(counts), moments[counts.index(max(counts))], sum(s >= at for s, _ in runs), busy / 1e6)
    return out


def test_synthesis_concurrency(spark, root, tables):
    single = {(r["request_key"], r["attempt"]): r for r in tables["synth_results"]}.values()
    runs = [(r["started_at"], r["finished_at"]) for r in single
            if r["started_at"] and r["finished_at"] and r["finished_at"] > r["started_at"]]
    got = {r["hour"]: (r["peak_running"], r["peak_at"], r["started"], r["busy_seconds"])
           for r in P.rows(R.synthesis_concurrency(spark, root))}
    assert got == most_at_once(runs)


def test_long_and_touching_attempts_run_at_once_as_counted_by_hand(spark):
    def at(minute, micros=0):
        return dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute, microseconds=micros)

    runs = [(at(5), at(190)), (at(10), at(20)), (at(20), at(30)), (at(20, 3), at(20, 9)), (at(20, 5), at(60)),
            (at(60), at(61)), (at(60), at(120))]
    rows = [(k, 1, s, e) for k, (s, e) in enumerate(runs)] + [(0, 1, *runs[0]), (90, 1, at(1), None), (91, 1, at(9), at(9))]
    table = spark.createDataFrame(rows, "request_key long, attempt int, started_at timestamp, finished_at timestamp")
    got = {r["hour"]: (r["peak_running"], r["peak_at"], r["started"], r["busy_seconds"])
           for r in P.rows(request_stats.synthesis_concurrency(table))}
    assert got == most_at_once(runs)
    assert got[at(0)][:2] == (4, at(20, 5)) and got[at(60)][:2] == (3, at(60)) and got[at(180)] == (1, at(180), 0, 600.0)


def test_overwritten_audio(spark, root, tables):
    drawn = defaultdict(dict)
    for r, o in P.events(tables["event_files"]):
        name, key, time = P.string(o.get("filename")), P.string(o.get("request_id")), P.ts_of(o)
        if "service" not in o and None not in (name, key, time):
            own = drawn[r["folder"], name]
            own[key] = min(time, own.get(key, time))
    want = set()
    for place, own in drawn.items():
        order = sorted((t, k) for k, t in own.items())
        want |= {(*place, k, t, after[1], after[0], order[-1][1]) for (t, k), after in zip(order, order[1:])}
    assert sorted(map(tuple, A.overwritten_audio(spark, root).collect())) == sorted(want)


def test_audio_replaced_twice_plays_the_last_event(spark):
    # Invented events: three draw one name, one of them logged twice; the older layout and other folders do not count.
    drawn = [("a", "k1", 5.0, ""), ("a", "k2", 7.0, ""), ("a", "k2", 6.0, ""), ("a", "k3", 6.0, ""), ("b", "k4", 9.0, ""),
             ("a", "k5", 9.0, ', "service": null')]
    bodies = [(f, f'{{"filename": "x.wav", "request_id": "{k}", "timestamp": {t}{more}}}') for f, k, t, more in drawn]
    table = spark.createDataFrame(bodies, "folder string, body string").selectExpr("folder", "parse_json(body) as event")
    assert sorted(map(tuple, assets.overwritten_audio(table).collect())) == [
        ("a", "x.wav", "k1", 5.0, "k2", 6.0, "k3"), ("a", "x.wav", "k2", 6.0, "k3", 6.0, "k3")]
