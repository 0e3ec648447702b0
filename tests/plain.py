"""Plain-Python versions of the jobs, written straight from their rules.

They loop over rows one by one, so they only suit small tables; the tests
compare the Spark jobs against them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import regex

UTC = dt.timezone.utc
WORD = re.compile(r"[a-z]{3,}(\r\n|[\n\r\x85\u2028\u2029])?\Z")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace()) + "\u2028\u2029\ufeff"


def loads_one(text):
    """(ok, value) for text that is exactly one JSON value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def integer(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return int(v)


def string(v):
    return v if isinstance(v, str) else None


def events(files):
    """(file row, object) for every event file."""
    for r in files:
        if not r["file_name"].endswith(".json"):
            continue
        ok, o = loads_one(r["body"])
        if ok and isinstance(o, dict):
            yield r, o


def ts_of(o):
    return num(o.get("timestamp"))


def whole(t):
    return int(t)  # truncates toward zero


def minute_of(t):
    s = whole(t)
    return dt.datetime.fromtimestamp(s - s % 60, UTC)


def half_even(x: Decimal, digits: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


def dec(x: float) -> Decimal:
    return Decimal(repr(x))


def mean(values):
    return sum(values) / len(values) if values else None


def minute_stats(files):
    g = defaultdict(list)
    for _, o in events(files):
        t = ts_of(o)
        if t is not None:
            g[minute_of(t)].append(o)
    out = {}
    for m, evs in g.items():
        lens = [integer(o.get("length")) for o in evs if integer(o.get("length")) is not None]
        pts = [num(o.get("processing_time")) for o in evs if num(o.get("processing_time")) is not None]
        out[m] = (len(evs), mean(lens), max(lens) if lens else None, min(lens) if lens else None,
                  mean(pts))
    return out


def word_counts(files, key=None):
    c = Counter()
    for _, o in events(files):
        t = string(o.get("text"))
        if t is None:
            continue
        for tok in t.lower().split(" "):
            if WORD.match(tok):
                c[(key(o), tok) if key else tok] += 1
    return c


def length_distribution(files):
    c = Counter()
    for _, o in events(files):
        n = integer(o.get("length"))
        c[None if n is None else n // 50] += 1
    return c


def dashboard(files):
    evs = [o for _, o in events(files)]
    total = len(evs)
    lens = [integer(o.get("length")) for o in evs if integer(o.get("length")) is not None]
    avg_len = half_even(Decimal(sum(lens)) / Decimal(len(lens)), 2) if lens else 0.0

    def avg_dec(name):
        if not total:
            return None
        s = sum(dec(num(o.get(name))) if num(o.get(name)) is not None else Decimal(1) for o in evs)
        return half_even(s / Decimal(total), 2)

    def breakdown(name, default):
        return dict(Counter(string(o.get(name)) if string(o.get(name)) is not None else default
                            for o in evs))

    order = sorted(evs, key=lambda o: (-(ts_of(o) or 0.0), string(o.get("request_id")) or ""))
    return dict(total_requests=total, avg_text_length=avg_len, avg_speed=avg_dec("speed"),
                avg_pitch=avg_dec("pitch"),
                voice_breakdown=breakdown("voice_selection", "unknown"),
                emotion_breakdown=breakdown("emotion_selected", "happy"),
                language_breakdown=breakdown("language_selected", "en"),
                recent_request_ids=[o.get("request_id") for o in order[:10]])


def preview(t, n=50):
    if t is None:
        return None
    return t[:n] + "..." if len(t) > n else t


def rejection(r):
    if not r["file_name"].endswith(".json"):
        return "name"
    b = r["body"]
    if b is None or b.strip(WS) == "":
        return "empty"
    ok, o = loads_one(b)
    if not ok:
        return "unparseable"
    return None if isinstance(o, dict) else "not_object"


def size_label(n):
    if n is None:
        return None
    if n < 1024:
        return f"{n} B"
    if n < 1048576:
        return f"{half_even(Decimal(n) / 1024, 2)} KB"
    return f"{half_even(Decimal(n) / 1048576, 2)} MB"


# --- requests ---------------------------------------------------------------------

FLOAT_RE = re.compile(r"[+-]?((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)([eE][+-]?\d(_?\d)*)?\Z"
                      r"|[+-]?(inf|infinity|nan)\Z", re.I)
INT_RE = re.compile(r"[+-]?\d(_?\d)*\Z")


def first_rows(requests):
    best = {}
    for r in requests:
        k = r["request_key"]
        key = (r["received_at"], r["payload"] is None, r["payload"] or "")
        if k not in best or key < best[k][0]:
            best[k] = (key, r)
    return {k: v[1] for k, v in best.items()}


def parse_number(v, kind):
    """(value, bad) for speed/pitch (float) or volume (int)."""
    if v is None:
        return None, False
    if isinstance(v, bool):
        return None, True
    if isinstance(v, (int, float)):
        return (float(v) if kind == "float" else int(v)), False
    if isinstance(v, str):
        s = v.strip(WS)
        if (FLOAT_RE if kind == "float" else INT_RE).match(s):
            return (float(s) if kind == "float" else int(s)), False
    return None, True


def outcome(req, attempt):
    ok, o = loads_one(req["payload"])
    if not ok or not isinstance(o, dict):
        return {"reason": "bad_payload"}
    speed, b1 = parse_number(o.get("speed"), "float")
    pitch, b2 = parse_number(o.get("pitch"), "float")
    volume, b3 = parse_number(o.get("volume"), "int")
    text = o.get("text")
    text = "" if text is None else (text if isinstance(text, str) else json.dumps(text))
    if b1 or b2 or b3:
        return {"reason": "bad_number", "text": text}
    if text == "":
        return {"reason": "empty_text", "text": text}
    emotion = o.get("emotion")
    emotion = emotion if emotion in ("happy", "sad", "angry", "calm") else "happy"

    def clamp(x, lo, hi):
        return max(lo, min(hi, x))

    res = {"text": text, "voice": o.get("voice") if o.get("voice") is not None else "female",
           "language": o.get("language") if o.get("language") is not None else "en",
           "emotion": emotion,
           "speed": clamp(1.0 if speed is None else speed, 0.5, 2.0),
           "pitch": clamp(1.0 if pitch is None else pitch, 0.5, 2.0),
           "volume": clamp(100 if volume is None else volume, 0, 100)}
    if attempt is None or attempt["error"] is not None or attempt["finished_at"] is None:
        res["reason"] = "synthesis_failed"
    elif attempt["audio_bytes"] is None or attempt["audio_bytes"] <= 100:
        res["reason"] = "no_audio"
    else:
        res["reason"] = "ok"
    return res


def latest_attempts(results):
    best = {}
    for r in results:
        k = r["request_key"]
        if k not in best or r["attempt"] > best[k]["attempt"]:
            best[k] = r
    return best


def outcomes(requests, results):
    firsts = first_rows(requests)
    att = latest_attempts(results)
    out = {}
    for k, r in firsts.items():
        o = outcome(r, att.get(k))
        o["received_at"] = r["received_at"]
        o["attempt"] = att.get(k)
        out[k] = o
    return out


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def script_of(text):
    for ch in text:
        if regex.match(r"\p{L}", ch):
            for s in ("Latin", "Telugu", "Devanagari", "Han"):
                if regex.match(rf"\p{{Script={s}}}", ch):
                    return s
            return "Other"
    return "None"


def md5(s):
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def is_close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _aware(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=UTC)
    if isinstance(v, list):
        return [_aware(x) for x in v]
    if isinstance(v, dict):
        return {k: _aware(x) for k, x in v.items()}
    return v


def rows(df):
    """Collected rows as dicts, with timestamps as UTC-aware datetimes."""
    return [_aware(r.asDict(recursive=True)) for r in df.collect()]


# --- the line-by-line reading of the streaming reports ----------------------------

def stream_rows(files):
    """Dicts as a JSON-lines reader sees every body: objects, array elements, or all-NULL rows."""
    for r in files:
        for line in re.split(r"\r\n|\r|\n", r["body"] or ""):
            if line.strip(WS) == "":
                continue
            ok, v = loads_one(line)
            items = v if ok and isinstance(v, list) else [v if ok else None]
            for item in items:
                yield item if isinstance(item, dict) else {}
