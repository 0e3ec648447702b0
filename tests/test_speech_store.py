"""Reuse of stored speech."""

import json

from pyspark.sql import functions as F

from tests import plain as P
from voxlake.operators.synthesis import valid_requests
from voxlake.plans import speech_store as S
from voxlake.plans.request_job import batches_of_days


def make_noise():
    return lambda text, **settings: text.encode()


def make_fussy():
    """A made-up synthesizer for the test that fails on one text."""
    def say(text, **settings):
        if "bad" in text:
            raise RuntimeError("no voice")
        return text.encode()
    return say


def test_same_speech_is_made_once(spark, data_dir, tmp_path):
    requests = spark.read.parquet(f"{data_dir}/sf0.001/speech_requests.parquet")
    first = {}
    for r in P.rows(requests):
        first[r["request_key"]] = min(first.get(r["request_key"], r["received_at"]), r["received_at"])
    speech, made_for = {}, {}
    for r in P.rows(valid_requests(requests)):
        speech[r["request_key"]] = r["spoken_text"], r["language"]
    for key in sorted(speech, key=lambda k: (first[k], k)):
        made_for.setdefault(speech[key], key)
    out = str(tmp_path / "out")
    counts = [S.speak(spark, batch, make_noise, out) for batch in batches_of_days(requests)]
    assert len(counts) > 1 and sum(c["made"] for c in counts) == len(made_for)
    assert S.speak(spark, requests, make_noise, out) == {"served": 0, "made": 0, "failed": 0}
    served = P.rows(S.served_requests(spark, out))
    assert {r["request_key"]: r["made_for"] for r in served} == {k: made_for[s] for k, s in speech.items()}
    assert len({r["clip"] for r in served}) == len(made_for) and len(served) == len(speech)


def test_failed_speech_is_tried_again(spark, tmp_path):
    rows = [(n, f"2026-03-0{n} 10:00:00", "c", "u", json.dumps({"text": text})) for n, text in ((1, "bad"), (2, "good"), (3, "bad"))]
    requests = spark.createDataFrame(rows, "request_key long, received_at string, client_ip string, user_agent string, payload string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    out = str(tmp_path / "out")
    assert S.speak(spark, requests.filter("request_key < 3"), make_fussy, out) == {"served": 1, "made": 1, "failed": 1}
    assert S.speak(spark, requests.filter("request_key = 3"), make_noise, out) == {"served": 1, "made": 1, "failed": 0}
    assert {r.request_key: r.made_for for r in S.served_requests(spark, out).collect()} == {2: 2, 3: 3}
