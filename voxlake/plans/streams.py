"""Streaming jobs run over the tables of a data root until all present input is processed.

Each function starts its stream with an ``availableNow`` trigger, waits for it to
finish and returns what the sink holds, which is the stream's result over all rows
so far. A stream has the same folder under the shared checkpoint root every time it
runs over a table, so that it goes on where it stopped. The long-running form is
the corresponding function in ``voxlake.streaming.jobs`` with its default
processing-time trigger.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.operators.requests import latest_attempts
from voxlake.plans.common import utc
from voxlake.session import file_stamp, run_folder, shared_root
from voxlake.sources.tables import read_table, table_path
from voxlake.streaming import jobs as J
from voxlake.streaming import live_outcomes as L
from voxlake.streaming.sinks import read_appended, read_changelog, read_latest_batch
from voxlake.streaming.sources import event_file_stream, request_stream, table_stream

ONCE = {"availableNow": True}


def _folder(spark: SparkSession, root: str, table: str, name: str) -> str:
    """The lasting folder of a stream over a table; a table in one file is another table once that file is replaced."""
    source = f"{table_path(root, table)}|{file_stamp(spark, table_path(root, table))}"
    return f"{shared_root(spark)}/voxlake/streams/{name}/{hashlib.sha256(source.encode()).hexdigest()[:32]}"


def _run(spark: SparkSession, root: str, name: str, start) -> str:
    base = _folder(spark, root, "event_files", name)
    q = start(f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return f"{base}/out"


def stream_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute statistics over the event folders read as a stream (update mode)."""
    utc(spark)
    files = event_file_stream(spark, root)
    out = _run(spark, root, "stream_minute_stats", lambda o, c: J.minute_stats(files, o, c, ONCE))
    return read_changelog(spark, out, ["window_start"])


def stream_minute_stats_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute statistics finalised after a ten-minute lateness bound (append mode)."""
    utc(spark)
    files = event_file_stream(spark, root)
    out = _run(spark, root, "stream_minute_stats_watermarked",
               lambda o, c: J.minute_stats_watermarked(files, o, c, trigger=ONCE))
    return read_appended(spark, out)


def stream_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per minute over the event folders read as a stream (complete mode)."""
    utc(spark)
    files = event_file_stream(spark, root)
    out = _run(spark, root, "stream_minute_counts", lambda o, c: J.minute_counts(files, o, c, ONCE))
    return read_latest_batch(spark, out)


def stream_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """All-time word counts over the event folders read as a stream (complete mode)."""
    utc(spark)
    files = event_file_stream(spark, root)
    out = _run(spark, root, "stream_word_frequency", lambda o, c: J.word_frequency(files, o, c, ONCE))
    return read_latest_batch(spark, out)


def stream_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """All-time length histogram over the event folders read as a stream, in bucket order."""
    utc(spark)
    files = event_file_stream(spark, root)
    out = _run(spark, root, "stream_length_distribution",
               lambda o, c: J.length_distribution(files, o, c, ONCE))
    return read_latest_batch(spark, out).orderBy(F.asc_nulls_first("length_bucket"))


def stream_requests_per_folder(spark: SparkSession, root: str) -> DataFrame:
    """Per-folder events per minute over valid event files read as a stream."""
    utc(spark)
    files = event_file_stream(spark, root)
    out = _run(spark, root, "stream_requests_per_folder",
               lambda o, c: J.requests_per_folder(files, o, c, ONCE))
    return read_changelog(spark, out, ["folder", "window_start"])


def stream_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard report kept current from the event folders read as a stream."""
    utc(spark)
    files = event_file_stream(spark, root)
    out = _run(spark, root, "stream_dashboard", lambda o, c: J.dashboard(files, o, c, trigger=ONCE))
    return read_latest_batch(spark, f"{out}/report")


INGEST_COLUMNS = ["folder", "file_name", "timestamp", "event_time", "request_id", "text", "length",
                  "voice_selection", "language_selected", "emotion_selected", "speed", "pitch",
                  "processing_time", "is_legacy"]


def stream_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Event files copied into the typed events table as they arrive (bad files quarantined)."""
    utc(spark)
    files = event_file_stream(spark, root)
    out = _run(spark, root, "stream_event_ingest", lambda o, c: J.event_ingest(files, o, c, ONCE))
    return read_appended(spark, out).filter(F.col("status") == "event").select(*INGEST_COLUMNS)


def stream_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute request outcomes by reason, from requests read as a stream."""
    utc(spark)
    base = _folder(spark, root, "speech_requests", "stream_outcome_counts")
    reported = run_folder(spark, "latest_attempts")
    read_table(spark, root, "synth_results").transform(latest_attempts).write.parquet(reported)
    attempts = spark.read.parquet(reported)
    reqs = request_stream(spark, root)
    q = J.outcome_counts(reqs, attempts, f"{base}/out", f"{base}/checkpoint", ONCE)
    q.awaitTermination()
    current = read_changelog(spark, f"{base}/out", ["request_key"])
    return current.groupBy("window_start", "reason").agg(F.count(F.lit(1)).alias("requests"))


def streaming_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute statistics, word frequency and length histogram on one stream together.

    The three queries share the source, each with its own trigger and
    checkpoint; this run processes all present input and reports, per query,
    the micro-batches run and the rows of its latest result.
    """
    utc(spark)
    base = _folder(spark, root, "event_files", "streaming_analytics")
    files = event_file_stream(spark, root)
    started = J.analytics(files, base, {name: ONCE for name in J.ANALYTICS})
    for q in started.values():
        q.awaitTermination()
    results = {
        "minute_stats": read_changelog(spark, f"{base}/minute_stats", ["window_start"]),
        "word_frequency": read_latest_batch(spark, f"{base}/word_frequency"),
        "length_distribution": read_latest_batch(spark, f"{base}/length_distribution"),
    }
    parts = [df.select(F.lit(name).alias("query"),
                       F.lit(len(started[name].recentProgress)).cast("long").alias("batches"),
                       F.count(F.lit(1)).alias("result_rows"))
             for name, df in results.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def live_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every request's final outcome, decided while requests and the speech service's reports came in as streams."""
    utc(spark)
    base = run_folder(spark, "live_request_outcomes")
    reports = table_stream(spark, root, "synth_results", L.REPORTS)
    L.live_outcomes(request_stream(spark, root), reports, f"{base}/out", f"{base}/checkpoint", trigger=ONCE).awaitTermination()
    L.close(spark, f"{base}/out")
    return L.published(spark, f"{base}/out")
