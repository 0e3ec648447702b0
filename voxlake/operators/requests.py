"""From received request bodies to one outcome per request.

A request key may be delivered several times (redeliveries, client retries);
the earliest delivery (ties: smallest payload) is the one that counts. Its
JSON body is validated and defaulted the way the service does, then paired
with the speech service's latest attempt for the key:

  bad_payload (500)       the body is not one JSON object
  bad_number (500)        speed/pitch not a number or numeric string, or
                          volume not a number or integer string
  empty_text (400)        text is '' (white space alone passes)
  synthesis_failed (500)  no attempt, an error, or no finish time
  no_audio (500)          audio missing or at most 100 bytes
  ok (200)

Every step is a column expression or an aggregate keyed by ``request_key``;
both sides are reduced to one row per key before they are joined, so the join
reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.functions import json as J
from voxlake.functions import text as X
from voxlake.functions.formats import (VALID_EMOTIONS, emotion_suffix, exact_ratio_rounded,
                                       size_label)
from voxlake.functions.time import epoch_seconds, local_text

# Defaults for absent or null request fields.
REQUEST_DEFAULTS = {"text": "", "voice": "female", "language": "en", "emotion": "happy",
                    "speed": 1.0, "pitch": 1.0, "volume": 100}
SPEED_RANGE = (0.5, 2.0)
PITCH_RANGE = (0.5, 2.0)
VOLUME_RANGE = (0, 100)
MIN_AUDIO_BYTES = 100  # audio must be strictly larger to count as produced

STATUS = {"bad_payload": 500, "bad_number": 500, "empty_text": 400,
          "synthesis_failed": 500, "no_audio": 500, "ok": 200}
VALIDATION_FAILURES = ("bad_payload", "bad_number", "empty_text")

_TRIM = X.TRIM_CLASS
# Numeric text accepted for speed and pitch: decimal or exponent notation,
# infinity or nan, optionally signed, digits may be grouped with '_'.
FLOAT_TEXT = (r"^[+-]?(?:(?:(?:\d(?:_?\d)*)?\.\d(?:_?\d)*|\d(?:_?\d)*\.?)"
              r"(?:[eE][+-]?\d(?:_?\d)*)?|(?i:inf|infinity|nan))$")
# Integer text accepted for volume.
INT_TEXT = r"^[+-]?\d(_?\d)*$"


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_key: its earliest delivery and how many deliveries it had.

    ``min`` over a struct is a partial aggregate, so repeated keys are reduced
    inside each task before the shuffle.
    """
    first = F.min(F.struct(F.col("received_at"), F.col("payload").isNull().alias("_null_payload"),
                           "payload", "client_ip", "user_agent"))
    return (requests.groupBy("request_key")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .select("request_key", "f.received_at", "f.payload", "f.client_ip",
                    "f.user_agent", "deliveries"))


REQUEST_FIELDS = ("text", "voice", "language", "emotion", "speed", "pitch", "volume")


def _number(v: Column, t: Column, kind: str) -> tuple[Column, Column]:
    """(value as double, is_bad) for a JSON field holding a number or numeric text.

    ``v`` is the field's VARIANT and ``t`` its JSON type name.
    """
    raw = X.trim_unicode(F.try_variant_get(v, "$", "string"))
    pattern = FLOAT_TEXT if kind == "float" else INT_TEXT
    value = (F.when(t == "number", F.try_variant_get(v, "$", "double"))
             .when((t == "string") & raw.rlike(pattern),
                   F.regexp_replace(raw, "_", "").try_cast("double")))
    absent = v.isNull() | (t == "null")
    bad = ~absent & value.isNull()
    if kind == "int":
        value = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).cast("double")
    return value, bad


def _text_value(v: Column, t: Column, default: str) -> Column:
    """A JSON field as text: strings as they are, other values as their JSON text."""
    return (F.when(v.isNull() | (t == "null"), F.lit(default))
            .when(t == "string", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def clamp(c: Column, lo, hi) -> Column:
    """Clamp into [lo, hi]; NaN clamps to hi, as the service's min/max did."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), c))


def parse_requests(first: DataFrame) -> DataFrame:
    """Effective request values and validation verdict for each first delivery.

    Adds ``is_object, text, voice, language, emotion, speed, pitch, volume,
    validation`` (NULL when the request passes validation). The body is parsed
    once, and each field's VARIANT and JSON type are computed once in their own
    projections before the rules use them.
    """
    cols = list(first.columns)
    p = first.withColumn("_v", J.single_json("payload"))
    p = p.select(*cols, J.is_object("_v").alias("is_object"),
                 *[J.field("_v", f, "variant").alias(f"_f_{f}") for f in REQUEST_FIELDS])
    p = p.select("*", *[F.schema_of_variant(f"_f_{f}").alias(f"_k_{f}") for f in REQUEST_FIELDS])
    p = p.select("*", *[J.type_name(f"_k_{f}").alias(f"_t_{f}") for f in REQUEST_FIELDS])

    def v(f):
        return F.col(f"_f_{f}")

    def t(f):
        return F.col(f"_t_{f}")

    speed, speed_bad = _number(v("speed"), t("speed"), "float")
    pitch, pitch_bad = _number(v("pitch"), t("pitch"), "float")
    volume, volume_bad = _number(v("volume"), t("volume"), "int")
    text = _text_value(v("text"), t("text"), REQUEST_DEFAULTS["text"])
    emotion_raw = F.try_variant_get(v("emotion"), "$", "string")
    emotion = F.when((t("emotion") == "string") & emotion_raw.isin(*VALID_EMOTIONS), emotion_raw)
    obj = F.col("is_object")
    validation = (F.when(~obj, "bad_payload")
                  .when(speed_bad | pitch_bad | volume_bad, "bad_number")
                  .when(text == "", "empty_text"))
    return p.select(
        *cols, "is_object",
        F.when(obj, text).alias("text"),
        F.when(obj, _text_value(v("voice"), t("voice"), REQUEST_DEFAULTS["voice"])).alias("voice"),
        F.when(obj, _text_value(v("language"), t("language"), REQUEST_DEFAULTS["language"]))
        .alias("language"),
        F.when(obj, F.coalesce(emotion, F.lit("happy"))).alias("emotion"),
        F.when(obj, clamp(F.coalesce(speed, F.lit(REQUEST_DEFAULTS["speed"])), *SPEED_RANGE))
        .alias("speed"),
        F.when(obj, clamp(F.coalesce(pitch, F.lit(REQUEST_DEFAULTS["pitch"])), *PITCH_RANGE))
        .alias("pitch"),
        F.when(obj, clamp(F.coalesce(volume, F.lit(float(REQUEST_DEFAULTS["volume"]))),
                          *VOLUME_RANGE).cast("int")).alias("volume"),
        validation.alias("validation"))


def latest_attempts(results: DataFrame) -> DataFrame:
    """The attempt with the highest number per request_key (reported copies collapse)."""
    last = F.max(F.struct("attempt", "started_at", "finished_at", "audio_bytes", "error"))
    return (results.groupBy("request_key").agg(last.alias("a"))
            .select("request_key", "a.attempt", "a.started_at", "a.finished_at",
                    "a.audio_bytes", "a.error"))


def asset_stem(key: Column, width: int = 8) -> Column:
    """Deterministic audio asset name ``tts_<hex>`` derived from the request key."""
    return F.concat(F.lit("tts_"), F.substring(F.sha2(F.concat(F.lit("audio:"), key.cast("string")), 256),
                                               1, width))


def request_id(key: Column) -> Column:
    """Deterministic 32-hex request id derived from the request key."""
    return F.md5(F.concat(F.lit("request:"), key.cast("string")))


def outcomes(requests: DataFrame, results: DataFrame) -> DataFrame:
    """One row per request_key with status, reason, effective settings and the attempt used."""
    return outcomes_for_first(first_deliveries(requests), latest_attempts(results))


def outcomes_for_first(first: DataFrame, attempts: DataFrame) -> DataFrame:
    """Outcomes of first deliveries (one row per key) against latest attempts (one per key)."""
    parsed = parse_requests(first)
    joined = parsed.join(attempts, "request_key", "left")
    failed = (F.col("attempt").isNull() | F.col("error").isNotNull()
              | F.col("finished_at").isNull())
    reason = (F.when(F.col("validation").isNotNull(), F.col("validation"))
              .when(failed, "synthesis_failed")
              .when(F.coalesce(F.col("audio_bytes") <= MIN_AUDIO_BYTES, F.lit(True)), "no_audio")
              .otherwise("ok"))
    status_map = F.create_map(*[x for k, s in STATUS.items() for x in (F.lit(k), F.lit(s))])
    return (joined.withColumn("reason", reason)
            .withColumn("status", status_map[F.col("reason")]))


def synthesize_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """The outcome table: settings, spoken text, audio size and URL only for ok requests."""
    return published_outcomes(outcomes(requests, results))


def published_outcomes(o: DataFrame) -> DataFrame:
    """What clients see of ``outcomes``."""
    ok = F.col("reason") == "ok"

    def only_ok(c):
        return F.when(ok, c)

    return o.select(
        "request_key", F.col("status").cast("int").alias("status"), "reason",
        only_ok(F.col("voice")).alias("voice"), only_ok(F.col("language")).alias("language"),
        only_ok(F.col("emotion")).alias("emotion"), only_ok(F.col("speed")).alias("speed"),
        only_ok(F.col("pitch")).alias("pitch"), only_ok(F.col("volume")).alias("volume"),
        only_ok(F.concat(F.col("text"), emotion_suffix(F.col("emotion")))).alias("spoken_text"),
        only_ok(F.col("audio_bytes")).alias("audio_bytes"),
        only_ok(F.concat(F.lit("/download/"), asset_stem(F.col("request_key")), F.lit(".mp3")))
        .alias("audio_url"))


def duration_seconds(start: str = "started_at", end: str = "finished_at") -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1e6)


def processing_time(start: str = "started_at", end: str = "finished_at") -> Column:
    """Attempt duration in seconds, rounded half-even to 3 decimals (exact)."""
    micros = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    return exact_ratio_rounded(micros, 1_000_000, 3).cast("double")


def request_events(requests: DataFrame, results: DataFrame, zone: str = "Asia/Kolkata",
                   voice_provider: str = "Google TTS (gTTS)") -> DataFrame:
    """The 16-field event the service logs for each ok request (undecorated text)."""
    o = outcomes(requests, results).filter(F.col("reason") == "ok")
    return logged_events(o, zone, voice_provider).drop("received_at")


def logged_events(successes: DataFrame, zone: str = "Asia/Kolkata",
                  voice_provider: str = "Google TTS (gTTS)") -> DataFrame:
    """The events of ok ``outcomes``, with the time each request was received."""
    ts = epoch_seconds("finished_at")
    return successes.select(
        "request_key", "received_at", ts.alias("timestamp"),
        local_text(F.col("finished_at"), zone, "yyyy-MM-dd HH:mm:ss").alias("datetime"),
        request_id(F.col("request_key")).alias("request_id"),
        "text", X.code_points("text").alias("length"),
        asset_stem(F.col("request_key")).alias("filename"),
        size_label("audio_bytes").alias("file_size"),
        F.lit(voice_provider).alias("voice_provider"),
        F.col("voice").alias("voice_selection"), F.col("language").alias("language_selected"),
        F.col("emotion").alias("emotion_selected"), "speed", "pitch", "volume",
        processing_time().alias("processing_time"), F.lit(True).alias("success"))


def legacy_events(requests: DataFrame, results: DataFrame, service: str = "speech-backend",
                  hostname: str = "localhost", platform: str = "Linux") -> DataFrame:
    """The older 20-field event with client and host context, for each ok request."""
    o = outcomes(requests, results).filter(F.col("reason") == "ok")
    return o.select(
        "request_key", epoch_seconds("finished_at").alias("timestamp"),
        "text", X.code_points("text").alias("length"), "client_ip", "user_agent",
        F.lit("POST").alias("method"), F.lit("/api/v1/synthesize").alias("endpoint"),
        F.lit("wav").alias("output_format"), F.lit("ffmpeg").alias("conversion_tool"),
        F.lit("1.0.0").alias("version"), size_label("audio_bytes").alias("file_size"),
        processing_time().alias("processing_time"), F.lit(True).alias("success"),
        F.lit(service).alias("service"), F.lit(hostname).alias("hostname"),
        F.lit(platform).alias("platform"), request_id(F.col("request_key")).alias("request_id"))


def settings_labels(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Engine and display settings of each ok request."""
    from voxlake.functions.formats import emotion_emoji, pitch_label, shortest_number, \
        words_per_minute
    o = outcomes(requests, results).filter(F.col("reason") == "ok")
    return o.select(
        "request_key", words_per_minute("speed").alias("words_per_minute"),
        pitch_label("pitch").alias("pitch_label"),
        F.concat(shortest_number("speed"), F.lit("x")).alias("speed_label"),
        F.concat(F.col("volume").cast("string"), F.lit("%")).alias("volume_label"),
        (F.col("volume") / F.lit(100.0)).alias("gain"),
        F.upper("voice").alias("voice_label"), F.upper("language").alias("language_label"),
        emotion_emoji("emotion").alias("emotion_label"))


def screen_text(requests: DataFrame, max_legacy_chars: int = 500) -> DataFrame:
    """The clients' text check: trim, reject blank, and (older client) reject over 500 code points."""
    first = first_deliveries(requests)
    v = J.single_json("payload")
    f = first.select("request_key", J.field(v, "text", "variant").alias("t"))
    text = F.when(J.json_type("t") == "string", F.try_variant_get("t", "$", "string"))
    trimmed = X.trim_unicode(text)
    accepted = F.coalesce(F.length(trimmed) > 0, F.lit(False))
    legacy = accepted & (F.length(trimmed) <= max_legacy_chars)
    return f.select("request_key", trimmed.alias("trimmed_text"), accepted.alias("accepted"),
                    legacy.alias("accepted_legacy"),
                    F.when(~accepted, "blank").when(~legacy, "too_long").alias("reason"))
