"""Event-folder reports compared with plain-Python versions of their rules."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import plain as P
from voxlake.plans import event_reports as R


def rows(df):
    return P.rows(df)


def test_minute_stats(spark, root, tables):
    got = {r["window_start"]: r for r in rows(R.minute_stats(spark, root))}
    want = P.minute_stats(tables["event_files"])
    assert set(got) == set(want)
    for m, (n, avg_len, mx, mn, avg_pt) in want.items():
        g = got[m]
        assert g["requests_per_minute"] == n
        assert (g["max_text_length"], g["min_text_length"]) == (mx, mn)
        assert P.is_close(g["avg_text_length"], avg_len)
        assert P.is_close(g["avg_processing_time_sec"], avg_pt)
        assert (g["window_end"] - g["window_start"]).total_seconds() == 60


def test_word_frequency_and_top_words(spark, root, tables):
    want = P.word_counts(tables["event_files"])
    got = {r["word"]: r["frequency"] for r in rows(R.word_frequency(spark, root))}
    assert got == dict(want)
    top = rows(R.top_words(spark, root))
    expected = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["rank"], r["word"], r["frequency"]) for r in top] == \
        [(i + 1, w, f) for i, (w, f) in enumerate(expected)]


def test_approx_top_words_within_budget(spark, root, tables):
    want = P.word_counts(tables["event_files"])
    got = rows(R.approx_top_words(spark, root))
    cut = sorted(want.values(), reverse=True)[:20][-1]
    assert len(got) == min(20, len(want))
    for r in got:
        assert abs(r["frequency"] - want[r["word"]]) <= 0.01 * want[r["word"]]
        assert want[r["word"]] >= 0.99 * cut


def test_top_words_by_language(spark, root, tables):
    want = P.word_counts(tables["event_files"],
                         key=lambda o: o.get("language_selected") if o.get("language_selected") is not None else "en")
    per = defaultdict(list)
    for (lang, w), f in want.items():
        per[lang].append((w, f))
    expected = {(lang, i + 1): (w, f) for lang, ws in per.items()
                for i, (w, f) in enumerate(sorted(ws, key=lambda x: (-x[1], x[0]))[:5])}
    got = {(r["language"], r["rank"]): (r["word"], r["frequency"])
           for r in rows(R.top_words_by_language(spark, root))}
    assert got == expected


def test_length_distribution_is_ordered(spark, root, tables):
    got = rows(R.length_distribution(spark, root))
    want = P.length_distribution(tables["event_files"])
    assert {r["length_bucket"]: r["count"] for r in got} == dict(want)
    keys = [r["length_bucket"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))


def test_busiest_minutes(spark, root, tables):
    want = P.minute_stats(tables["event_files"])
    order = sorted(want.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    got = rows(R.busiest_minutes(spark, root))
    assert [(r["rank"], r["window_start"], r["requests_per_minute"]) for r in got] == \
        [(i + 1, m, v[0]) for i, (m, v) in enumerate(order)]


def test_dashboard_report(spark, root, tables):
    got = rows(R.dashboard_report(spark, root))
    assert len(got) == 1
    want = P.dashboard(tables["event_files"])
    g = got[0]
    for k, v in want.items():
        assert g[k] == v, k


def test_activity_feed(spark, root, tables):
    evs = [o for _, o in P.events(tables["event_files"])]
    order = sorted(evs, key=lambda o: (-(P.ts_of(o) or 0.0), o.get("request_id") or ""))
    got = rows(R.dashboard_activity_feed(spark, root))
    assert [r["entry_no"] for r in got] == [len(evs) - i for i in range(min(5, len(evs)))]

    def label(v):
        return "N/A" if v is None or v == "" else v

    for r, o in zip(got, order):
        assert r["request_id"] == o.get("request_id")
        assert r["preview"] == P.preview(o.get("text"))
        assert (r["voice"], r["language"], r["emotion"]) == (
            label(o.get("voice_selection")), label(o.get("language_selected")),
            label(o.get("emotion_selected")))
        assert r["size"] == o.get("file_size")
    newest = P.ts_of(order[0])
    assert got[0]["last_request_time"].timestamp() == pytest.approx(newest, abs=1e-6)


def test_recent_events_by_folder(spark, root, tables):
    per = defaultdict(list)
    for f, o in P.events(tables["event_files"]):
        per[f["folder"]].append(o)
    want = {}
    for folder, evs in per.items():
        evs.sort(key=lambda o: (-(P.ts_of(o) or 0.0), o.get("request_id") or ""))
        for i, o in enumerate(evs[:10]):
            want[(folder, i + 1)] = (o.get("request_id"), P.preview(o.get("text")))
    got = {(r["folder"], r["rank"]): (r["request_id"], r["preview"])
           for r in rows(R.recent_events_by_folder(spark, root))}
    assert got == want


def test_folder_dashboard(spark, root, tables):
    per = defaultdict(list)
    for f, o in P.events(tables["event_files"]):
        per[f["folder"]].append(o)
    got = {r["folder"]: r for r in rows(R.folder_dashboard(spark, root))}
    assert set(got) == set(per)
    for folder, evs in per.items():
        g = got[folder]
        lens = [P.integer(o.get("length")) for o in evs if P.integer(o.get("length")) is not None]
        assert g["total_requests"] == len(evs)
        assert g["avg_text_length"] == (P.half_even(Decimal(sum(lens)) / len(lens), 2) if lens else 0.0)
        speeds = sum(P.dec(P.num(o.get("speed"))) if P.num(o.get("speed")) is not None else Decimal(1)
                     for o in evs)
        assert g["avg_speed"] == P.half_even(speeds / len(evs), 2)
        assert g["legacy_events"] == sum("service" in o for o in evs)
        ts = [P.ts_of(o) for o in evs if P.ts_of(o) is not None]
        assert g["newest_timestamp"] == (max(ts) if ts else None)


def test_daily_breakdowns_sum_to_day_totals(spark, root, tables):
    got = rows(R.daily_breakdowns(spark, root))
    want = Counter()
    for _, o in P.events(tables["event_files"]):
        t = P.ts_of(o)
        day = None if t is None else P.dt.datetime.fromtimestamp(t, P.UTC).date()
        for dim, name, default in (("voice", "voice_selection", "unknown"),
                                   ("emotion", "emotion_selected", "happy"),
                                   ("language", "language_selected", "en")):
            v = o.get(name)
            want[(day, dim, v if v is not None else default)] += 1
    assert {(r["day"], r["dimension"], r["value"]): r["events"] for r in got} == dict(want)


def test_corrupt_event_files(spark, root, tables):
    want = {(r["folder"], r["file_name"]): P.rejection(r) for r in tables["event_files"]}
    want = {k: v for k, v in want.items() if v is not None}
    got = {(r["folder"], r["file_name"]): r["reason"] for r in rows(R.corrupt_event_files(spark, root))}
    assert got == want


def test_duplicate_event_bodies(spark, root, tables):
    g = defaultdict(list)
    for f, o in P.events(tables["event_files"]):
        g[f["body"]].append(f)
    want = {P.md5(b): (len(fs), sorted({f["folder"] for f in fs}))
            for b, fs in g.items() if len(fs) >= 2}
    got = {r["body_md5"]: (r["copies"], r["folders"]) for r in rows(R.duplicate_event_bodies(spark, root))}
    assert got == want


def test_event_field_usage(spark, root, tables):
    want = Counter()
    nulls = Counter()
    for f, o in P.events(tables["event_files"]):
        lay = "legacy" if "service" in o else "current"
        for k, v in o.items():
            want[(f["folder"], lay, k)] += 1
            nulls[(f["folder"], lay, k)] += v is None
    got = rows(R.event_field_usage(spark, root))
    assert {(r["folder"], r["layout"], r["field"]): (r["events"], r["null_values"]) for r in got} == \
        {k: (n, nulls[k]) for k, n in want.items()}


def test_datetime_offsets(spark, root, tables):
    import re
    want = defaultdict(list)
    for f, o in P.events(tables["event_files"]):
        t, d = P.ts_of(o), P.string(o.get("datetime"))
        if t is None or d is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", d):
            continue
        try:
            local = P.dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S").replace(tzinfo=P.UTC)
        except ValueError:
            continue
        diff = Decimal(int(local.timestamp()) - P.whole(t)) / 60
        off = int(diff.quantize(Decimal(1), rounding="ROUND_HALF_UP"))
        want[(f["folder"], off)].append(t)
    got = {(r["folder"], r["offset_minutes"]): (r["events"], r["first_timestamp"])
           for r in rows(R.datetime_offsets(spark, root))}
    assert got == {k: (len(v), min(v)) for k, v in want.items()}


def test_event_local_times(spark, root, tables):
    from zoneinfo import ZoneInfo
    zone = ZoneInfo("Asia/Kolkata")
    want = {}
    for f, o in P.events(tables["event_files"]):
        t = P.ts_of(o)
        if t is None:
            continue
        local = P.dt.datetime.fromtimestamp(P.whole(t), zone)
        text = local.strftime("%Y-%m-%d %H:%M:%S")
        tod = f"{local.hour % 12 or 12}:{local:%M:%S} {'AM' if local.hour < 12 else 'PM'}"
        want[(f["folder"], f["file_name"])] = (text, tod, o.get("datetime") == text)
    got = {(r["folder"], r["file_name"]): (r["local_datetime"], r["time_of_day"], r["matches_stored"])
           for r in rows(R.event_local_times(spark, root))}
    assert got == want


def test_late_events_by_minute(spark, root, tables):
    g = defaultdict(list)
    for f, o in P.events(tables["event_files"]):
        t = P.ts_of(o)
        if t is not None:
            g[P.minute_of(t)].append(f["written_at"].timestamp() - t)
    want = {m: (len(v), sum(x > 600 for x in v), max(v)) for m, v in g.items() if any(x > 600 for x in v)}
    got = {r["window_start"]: (r["events"], r["late_events"], r["max_lag_seconds"])
           for r in rows(R.late_events_by_minute(spark, root))}
    assert set(got) == set(want)
    for k, (n, late, lag) in want.items():
        assert got[k][:2] == (n, late)
        assert got[k][2] == pytest.approx(lag, abs=1e-5)


def test_folder_event_gaps(spark, root, tables):
    per = defaultdict(list)
    for f, o in P.events(tables["event_files"]):
        if P.ts_of(o) is not None:
            per[f["folder"]].append(P.ts_of(o))
    got = {r["folder"]: r for r in rows(R.folder_event_gaps(spark, root))}
    assert set(got) == set(per)
    for folder, ts in per.items():
        ts.sort()
        gaps = [(b - a, a) for a, b in zip(ts, ts[1:])]
        g = got[folder]
        assert (g["events"], g["first_timestamp"], g["last_timestamp"]) == (len(ts), ts[0], ts[-1])
        if gaps:
            best = max(gaps, key=lambda x: (x[0], -x[1]))
            assert g["max_gap_seconds"] == best[0] and g["gap_start"] == best[1]
        else:
            assert g["max_gap_seconds"] is None and g["gap_start"] is None


def test_usage_by_hour_and_language_stats(spark, root, tables):
    want = Counter()
    chars = Counter()
    for _, o in P.events(tables["event_files"]):
        t = P.ts_of(o)
        if t is None:
            continue
        hour = P.dt.datetime.fromtimestamp(t, P.UTC).replace(minute=0, second=0, microsecond=0)
        lang = o.get("language_selected") if o.get("language_selected") is not None else "en"
        emo = o.get("emotion_selected") if o.get("emotion_selected") is not None else "happy"
        want[(hour, lang, emo)] += 1
        chars[(hour, lang, emo)] += P.integer(o.get("length")) or 0
    got = {(r["hour"], r["language"], r["emotion"]): (r["events"], r["characters"])
           for r in rows(R.usage_by_hour(spark, root))}
    assert got == {k: (n, chars[k]) for k, n in want.items()}


def test_text_script_by_language(spark, root, tables):
    want = Counter()
    chars = Counter()
    for _, o in P.events(tables["event_files"]):
        t = P.string(o.get("text"))
        if t is None:
            continue
        lang = o.get("language_selected") if o.get("language_selected") is not None else "en"
        k = (lang, P.script_of(t))
        want[k] += 1
        chars[k] += len(t)
    got = {(r["language"], r["script"]): (r["events"], r["characters"])
           for r in rows(R.text_script_by_language(spark, root))}
    assert got == {k: (n, chars[k]) for k, n in want.items()}


def test_repeated_texts(spark, root, tables):
    g = defaultdict(list)
    for _, o in P.events(tables["event_files"]):
        if P.string(o.get("text")) is not None:
            g[o["text"]].append(o)
    want = {}
    for t, evs in g.items():
        if len(evs) >= 2:
            ts = [P.ts_of(o) for o in evs if P.ts_of(o) is not None]
            langs = sorted({o.get("language_selected") for o in evs if o.get("language_selected") is not None})
            want[t] = (len(evs), langs, min(ts) if ts else None, max(ts) if ts else None, len(t))
    got = {r["text"]: (r["events"], r["languages"], r["first_timestamp"], r["last_timestamp"], r["characters"])
           for r in rows(R.repeated_texts(spark, root))}
    assert got == want


def test_latency_model_matches_least_squares(spark, root, tables):
    import numpy as np
    per = defaultdict(list)
    for _, o in P.events(tables["event_files"]):
        n, p = P.integer(o.get("length")), P.num(o.get("processing_time"))
        if n is not None and p is not None:
            lang = o.get("language_selected") if o.get("language_selected") is not None else "en"
            per[lang].append((n, p))
    got = {r["language"]: r for r in rows(R.latency_model(spark, root))}
    assert set(got) == set(per)
    for lang, pts in per.items():
        x = np.array([a for a, _ in pts], float)
        y = np.array([b for _, b in pts], float)
        g = got[lang]
        assert g["n"] == len(pts)
        if len(set(x)) < 2:
            assert g["slope"] == 0.0 and g["intercept"] == pytest.approx(y.mean())
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert g["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert g["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        if len(set(y)) > 1:
            res = ((y - intercept - slope * x) ** 2).sum()
            tot = ((y - y.mean()) ** 2).sum()
            assert g["r2"] == pytest.approx(1 - res / tot, rel=1e-6, abs=1e-9)


def test_latency_outliers(spark, root, tables):
    import statistics
    per = defaultdict(list)
    for f, o in P.events(tables["event_files"]):
        p = P.num(o.get("processing_time"))
        if p is not None:
            lang = o.get("language_selected") if o.get("language_selected") is not None else "en"
            per[lang].append((f, p))
    want = set()
    for lang, items in per.items():
        vals = [p for _, p in items]
        m, sd = statistics.fmean(vals), statistics.pstdev(vals)
        if sd > 0:
            want |= {(f["folder"], f["file_name"]) for f, p in items if p - m > 3 * sd}
    got = {(r["folder"], r["file_name"]) for r in rows(R.latency_outliers(spark, root))}
    assert got == want


def test_approx_estimates_within_budget(spark, root, tables):
    texts = defaultdict(set)
    pts = defaultdict(list)
    for _, o in P.events(tables["event_files"]):
        t = P.ts_of(o)
        if t is None:
            continue
        when = P.dt.datetime.fromtimestamp(t, P.UTC)
        if P.string(o.get("text")) is not None:
            texts[when.date()].add(o["text"])
        if P.num(o.get("processing_time")) is not None:
            pts[when.replace(minute=0, second=0, microsecond=0)].append(o["processing_time"])
    for r in rows(R.approx_distinct_texts_daily(spark, root)):
        assert abs(r["distinct_texts"] - len(texts[r["day"]])) <= 0.05 * len(texts[r["day"]])
    got = rows(R.approx_processing_time_quantiles(spark, root))
    assert {r["hour"] for r in got} == set(pts)
    for r in got:
        vals = sorted(pts[r["hour"]])
        assert r["events"] == len(vals)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = next(v for i, v in enumerate(vals) if i + 1 >= q * len(vals))
            assert abs(r[name] - exact) <= 0.05 * abs(exact)


def test_layout_share_daily(spark, root, tables):
    want = Counter()
    for _, o in P.events(tables["event_files"]):
        t = P.ts_of(o)
        day = None if t is None else P.dt.datetime.fromtimestamp(t, P.UTC).date()
        want[(day, "legacy" if "service" in o else "current", P.string(o.get("voice_provider")))] += 1
    got = {(r["day"], r["layout"], r["voice_provider"]): r["events"]
           for r in rows(R.layout_share_daily(spark, root))}
    assert got == dict(want)
