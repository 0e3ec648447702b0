"""A lasting store of synthesized speech, so that the same speech is made only once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.functions.formats import emotion_suffix
from voxlake.functions.rows import keep_rows
from voxlake.operators import requests as RQ
from voxlake.operators.synthesis import SYNTH_INPUT, synthesize_batch
from voxlake.plans.common import utc
from voxlake.sources.run_store import RunStore

LOG = logging.getLogger(__name__)
CLIPS = "clip string, made_for long, audio binary"
SERVED = "request_key long, clip string, made_for long"


def speak(spark: SparkSession, requests: DataFrame, make_synthesizer: Callable, out: str, heeded: Sequence[str] = ()) -> dict[str, int]:
    """Give every valid request of a batch its audio, synthesizing only speech that the store at ``out`` lacks.

    Speech is the same when the spoken text, the language and the settings named in
    ``heeded`` are equal. It is made for the earliest request. Speech that fails
    leaves no audio, so its requests stay unserved and a later one tries again. Returns
    how many requests were ``served``, and how much speech was ``made`` and ``failed``.
    """
    store = RunStore(utc(spark), out)
    known = store.read("served", SERVED).select("request_key")
    valid = keep_rows(RQ.parse_requests(RQ.first_deliveries(requests)), F.col("validation").isNull()).join(
        known, "request_key", "left_anti").withColumn("spoken_text", F.concat("text", emotion_suffix(F.col("emotion"))))
    speech = F.to_json(F.struct("spoken_text", "language", *heeded))
    run = store.begin()
    asked = run.write("asked", valid.select("received_at", *SYNTH_INPUT, F.sha2(speech.cast("binary"), 256).alias("clip")))
    # The least of each group is found before the shuffle, so a text that many ask for is no burden.
    first = asked.groupBy("clip").agg(F.min(F.struct("received_at", *SYNTH_INPUT)).alias("r")).join(
        store.read("clips", CLIPS).filter("audio is not null").select("clip"), "clip", "left_anti").select("clip", "r.*")
    made = synthesize_batch(first, make_synthesizer).select("request_key", "audio")
    clips = run.write("clips", first.select("clip", "request_key").join(made, "request_key").select(
        "clip", F.col("request_key").alias("made_for"), "audio"))
    stored = store.read("clips", CLIPS).filter("audio is not null").select("clip", "made_for").union(
        clips.filter("audio is not null").select("clip", "made_for"))
    served = run.write("served", asked.select("request_key", "clip").join(stored, "clip").select("request_key", "clip", "made_for"))
    counts = {"served": served.count(), "made": clips.filter("audio is not null").count(), "failed": clips.filter("audio is null").count()}
    LOG.info("Speech: %s", counts)
    if counts["served"]:
        run.commit()
    return counts


def served_requests(spark: SparkSession, out: str) -> DataFrame:
    """Every served request with the name of its audio and the request that this was made for."""
    return RunStore(spark, out).read("served", SERVED).drop("run")
