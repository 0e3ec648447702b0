"""Processing speech requests batch by batch into lasting tables.

Each batch is a run of a store (see ``voxlake.sources.run_store``) that adds

  outcomes  one row per request key, with the request's effective values and the
            speech service's attempt
  events    the event of every successful request as JSON, as the service logs it
  audio     the asset name and size of every successful request's audio
  clips     the audio itself, if the caller supplies a synthesizer

A key counts with its earliest delivery: one that is sent again later changes
nothing, and neither does a batch that runs twice. Should an earlier delivery turn
up in a later run, it takes the place of the stored one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.functions.formats import emotion_suffix
from voxlake.functions.time import utc_day
from voxlake.operators import requests as RQ
from voxlake.operators.synthesis import synthesize_batch
from voxlake.sources.run_store import RunStore

OUTCOMES = ("request_key long, received_at timestamp, status int, reason string, text string, voice string, language string, "
            "emotion string, speed double, pitch double, volume int, started_at timestamp, finished_at timestamp, "
            "audio_bytes long, replaces boolean")
EVENTS = ("request_key long, received_at timestamp, timestamp double, datetime string, request_id string, text string, "
          "length int, filename string, file_size string, voice_provider string, voice_selection string, "
          "language_selected string, emotion_selected string, speed double, pitch double, volume int, "
          "processing_time double, success boolean")
AUDIO = "request_key long, received_at timestamp, asset_name string, audio_bytes long"
CLIPS = "request_key long, received_at timestamp, asset_name string, size_bytes long, audio binary"
TABLES = {"outcomes": OUTCOMES, "events": EVENTS, "audio": AUDIO, "clips": CLIPS}


def _as(df: DataFrame, schema: str) -> DataFrame:
    """The columns of ``schema``, in its order and types."""
    return df.select(*[F.col(name).cast(kind) for name, kind in (c.split(" ") for c in schema.split(", "))])


def process_batch(spark: SparkSession, requests: DataFrame, results: DataFrame, out: str, zone: str = "Asia/Kolkata",
                  make_synthesizer: Callable | None = None) -> int:
    """Add the outcomes, events and audio of one batch of requests to the store at ``out``; returns the outcomes added."""
    store = RunStore(spark, out)
    first = RQ.first_deliveries(requests)
    stored = store.read("outcomes", OUTCOMES).groupBy("request_key").agg(F.min("received_at").alias("_stored"))
    new = first.join(stored, "request_key", "left").filter(
        F.col("_stored").isNull() | (F.col("received_at") < F.col("_stored"))).withColumn("replaces", F.col("_stored").isNotNull())
    # Only attempts of this batch's keys are worth a shuffle.
    attempts = RQ.latest_attempts(results.join(requests.select("request_key").distinct(), "request_key", "left_semi"))
    run = store.begin()
    outcomes = run.write("outcomes", _as(RQ.outcomes_for_first(new, attempts), OUTCOMES))
    added = outcomes.count()
    if not added:
        return 0
    successes = outcomes.filter("reason = 'ok'")
    run.write("events", _as(RQ.logged_events(successes, zone), EVENTS), "json")
    run.write("audio", _as(successes.withColumn("asset_name", RQ.asset_stem(F.col("request_key"))), AUDIO))
    if make_synthesizer is not None:
        asked = successes.withColumn("spoken_text", F.concat("text", emotion_suffix(F.col("emotion"))))
        clips = synthesize_batch(asked, make_synthesizer).filter(F.length("audio") > RQ.MIN_AUDIO_BYTES)
        run.write("clips", _as(clips.join(successes.select("request_key", "received_at"), "request_key"), CLIPS))
    run.commit()
    return added


def stored(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the store's tables, with the earliest delivery of every key."""
    store = RunStore(spark, out)
    rows = store.read(table, TABLES[table], kind="json" if table == "events" else "parquet").drop("run")
    # Usually empty: a batch rarely brings a delivery that is earlier than a stored one.
    replaced = store.read("outcomes", OUTCOMES).filter("replaces").groupBy("request_key").agg(
        F.min("received_at").alias("_first"))
    return rows.join(replaced, "request_key", "left").filter(
        F.col("_first").isNull() | (F.col("received_at") == F.col("_first"))).drop("_first")


def batches_of_days(requests: DataFrame, count: int = 3) -> Iterator[DataFrame]:
    """Requests in up to ``count`` batches of whole UTC days, oldest first."""
    days = sorted(r[0] for r in requests.select(utc_day("received_at")).distinct().collect())  # one row per calendar day
    size = -(-len(days) // count) if days else 1
    for n in range(0, len(days), size):
        begin, end = days[n], days[min(n + size, len(days)) - 1] + dt.timedelta(days=1)
        yield requests.filter((F.col("received_at") >= F.lit(begin).cast("timestamp")) & (
            F.col("received_at") < F.lit(end).cast("timestamp")))


def process_days(spark: SparkSession, requests: DataFrame, results: DataFrame, out: str, runs: int = 3, **kw) -> None:
    """Process requests in up to ``runs`` batches of whole UTC days."""
    for batch in batches_of_days(requests, runs):
        process_batch(spark, batch, results, out, **kw)


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """What the store holds for each UTC day of the keys' earliest deliveries."""
    counts = {"outcomes": F.count("*"), "ok_outcomes": F.count_if(F.col("reason") == "ok")}
    parts = [
        stored(spark, out, "outcomes").groupBy(utc_day("received_at").alias("day")).agg(*[c.alias(n) for n, c in counts.items()]),
        stored(spark, out, "events").groupBy(utc_day("received_at").alias("day")).agg(F.count("*").alias("events")),
        stored(spark, out, "audio").groupBy(utc_day("received_at").alias("day")).agg(
            F.count("*").alias("audio_entries"), F.sum("audio_bytes").alias("audio_bytes"))]
    columns = (*counts, "events", "audio_entries", "audio_bytes")
    whole = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return whole.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])
