"""Joining logged events back to the requests they came from, which share no key.

An event belongs to a successful request if it has the request's text and the
duration of its synthesis, and was logged within a short time after that ended.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxlake.operators.requests import logged_events, processing_time

MAX_DELAY_SECONDS = 5.0
#: Fields without which an event can neither be matched nor counted.
NEEDED = ("text", "processing_time", "timestamp")


def request_side(successes: DataFrame) -> DataFrame:
    """What successful ``outcomes`` are matched on: text, duration and the end of their synthesis in microseconds."""
    return successes.select("request_key", F.md5(F.col("text").cast("binary")).alias("content"), processing_time().alias("took"),
                            F.unix_micros("finished_at").alias("ended"))


def event_side(events: DataFrame) -> DataFrame:
    """What typed events are matched on; a missing field leaves a null, which matches nothing."""
    return events.select("folder", "file_name", F.md5(F.col("text").cast("binary")).alias("content"),
                         F.col("processing_time").alias("took"), F.round(F.col("timestamp") * 1e6).try_cast("long").alias("logged"))


def matches(requests: DataFrame, events: DataFrame, max_delay: float = MAX_DELAY_SECONDS) -> DataFrame:
    """All pairs of a request and an event that belong together: ``request_key``, ``folder``, ``file_name``.

    Time is cut into bins as long as the delay, and a request looks into its own
    bin and the next. So even a text that most requests share is joined in small
    groups, each of a few seconds.
    """
    delay = max(1, round(max_delay * 1e6))
    own = F.floor(F.col("ended") / delay)
    asked = requests.withColumn("bin", F.explode(F.array(own, own + 1)))
    found = events.withColumn("bin", F.floor(F.col("logged") / delay))
    return asked.join(found, ["content", "took", "bin"]).filter(
        (F.col("logged") >= F.col("ended")) & (F.col("logged") - F.col("ended") <= delay)).select("request_key", "folder", "file_name")


def with_unmatched(pairs: DataFrame, requests: DataFrame, events: DataFrame) -> DataFrame:
    """``matched`` pairs, requests whose event was ``never_logged``, and events with ``no_outcome``."""
    none = F.lit(None).cast("string")
    lost = requests.join(pairs, "request_key", "left_anti").select(
        "request_key", none.alias("folder"), none.alias("file_name"), F.lit("never_logged").alias("status"))
    strange = events.join(pairs, ["folder", "file_name"], "left_anti").select(
        F.lit(None).cast("long").alias("request_key"), "folder", "file_name", F.lit("no_outcome").alias("status"))
    return pairs.withColumn("status", F.lit("matched")).union(lost).union(strange)


def match_counts(matched: DataFrame) -> DataFrame:
    """One row: successful requests, those never logged, events, and events without a request."""
    return matched.agg(
        F.count_distinct("request_key").alias("ok_outcomes"), F.count_if(F.col("status") == "never_logged").alias("never_logged"),
        F.count_distinct("folder", "file_name").alias("events"), F.count_if(F.col("status") == "no_outcome").alias("no_outcome"))


def is_whole() -> Column:
    """Whether a typed event has all fields that matching needs."""
    return reduce(and_, [F.col(c).isNotNull() for c in NEEDED])


def repaired_history(events: DataFrame, successes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each logged event once, and a new event for every success that ``pairs`` has no event for.

    ``events`` are typed events with the columns ``folder``, ``file_name``,
    ``written_at`` and ``body_hash``; of files with one body the first written
    stands for all. Events that are not whole are left out. ``origin`` says which
    events were ``logged`` and which ``rebuilt``.
    """
    whole = events.filter(is_whole())
    first = F.min_by(F.struct(*whole.columns), F.struct("written_at", "file_name", "folder"))
    logged = whole.groupBy("body_hash").agg(first.alias("event")).select(
        F.lit("logged").alias("origin"), F.lit(None).cast("long").alias("request_key"), "event.*").drop("body_hash")
    rebuilt = logged_events(successes.join(pairs, "request_key", "left_anti")).drop("received_at").withColumn(
        "origin", F.lit("rebuilt"))
    return logged.unionByName(rebuilt, allowMissingColumns=True)
