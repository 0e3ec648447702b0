"""Jobs over received requests (``speech_requests``) and speech-service attempts (``synth_results``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.functions.time import epoch_timestamp, utc_day
from voxlake.operators import event_match as M
from voxlake.operators import forecast as FC
from voxlake.operators import request_stats as RS
from voxlake.operators import requests as RQ
from voxlake.operators import voices as V
from voxlake.plans import request_job
from voxlake.plans.common import utc
from voxlake.session import run_folder
from voxlake.sources.event_files import EVENT_FILE_SCHEMA, events
from voxlake.sources.tables import read_table, spread, table_path

LOG = logging.getLogger(__name__)


def _inputs(spark: SparkSession, root: str):
    utc(spark)
    return read_table(spark, root, "speech_requests"), read_table(spark, root, "synth_results")


def synthesize_requests(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per request key: status, reason, effective settings, audio size and URL.

    Outcomes, events and audio names go to lasting tables, from which the result is read.
    """
    out = run_folder(spark, "synthesize_requests")
    request_job.process_batch(spark, *_inputs(spark, root), out)
    return RQ.published_outcomes(request_job.stored(spark, out, "outcomes"))


def request_events(spark: SparkSession, root: str) -> DataFrame:
    """The event record the service logs for every successful request."""
    out = run_folder(spark, "request_events")
    request_job.process_batch(spark, *_inputs(spark, root), out)
    return request_job.stored(spark, out, "events").drop("received_at")


def process_request_batches(spark: SparkSession, root: str) -> DataFrame:
    """Daily outcomes, events and audio in the lasting tables that batches of requests were added to, day by day."""
    out = run_folder(spark, "process_request_batches")
    request_job.process_days(spark, *_inputs(spark, root), out)
    return request_job.daily_totals(spark, out)


def build_legacy_events(spark: SparkSession, root: str) -> DataFrame:
    """The older 20-field event with client and host context for every success."""
    return RQ.legacy_events(*_inputs(spark, root))


def speech_settings_labels(spark: SparkSession, root: str) -> DataFrame:
    """Speaking rate, pitch, speed and volume labels and gain of each success."""
    return RQ.settings_labels(*_inputs(spark, root))


def screen_text(spark: SparkSession, root: str) -> DataFrame:
    """The clients' text check applied to every request."""
    utc(spark)
    return RQ.screen_text(read_table(spark, root, "speech_requests"))


def failure_reasons_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily request outcomes by reason, with each reason's share of the day."""
    return RS.failure_reasons_daily(*_inputs(spark, root))


def requests_without_result(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests the speech service never reported on."""
    return RS.requests_without_result(*_inputs(spark, root))


def wasted_synthesis(spark: SparkSession, root: str) -> DataFrame:
    """Attempts spent on unknown or invalid requests."""
    return RS.wasted_synthesis(*_inputs(spark, root))


def synthesis_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts by error text and how many of their requests recovered."""
    utc(spark)
    return RS.synthesis_error_summary(read_table(spark, root, "synth_results"))


def request_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of client redeliveries and service attempts per request key."""
    return RS.request_retry_summary(*_inputs(spark, root))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    """The twenty client addresses sending the most requests."""
    utc(spark)
    return RS.top_clients(read_table(spark, root, "speech_requests"), 20)


def request_volume_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and distinct requests per minute."""
    utc(spark)
    return RS.request_volume_by_minute(read_table(spark, root, "speech_requests"))


def synthesis_time_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Speech-service time per fifty-character text-length bucket."""
    return RS.synthesis_time_by_length(*_inputs(spark, root))


def payload_field_usage(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types clients send in request bodies."""
    utc(spark)
    return RS.payload_field_usage(read_table(spark, root, "speech_requests"))


def approx_distinct_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily deliveries and estimated distinct client addresses."""
    utc(spark)
    return RS.approx_distinct_clients_daily(read_table(spark, root, "speech_requests"))


def voice_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every requested voice name resolved against the installed voice catalog."""
    utc(spark)
    catalog = V.voice_catalog(read_table(spark, root, "system_voices"))
    asked = V.requested_voices(read_table(spark, root, "speech_requests"))
    return V.resolve_voices(asked, catalog)


def hourly_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hourly speech-service attempts, failures and failure share, for alerting."""
    utc(spark)
    return RS.hourly_error_rate(read_table(spark, root, "synth_results"))


def voice_usage_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Successful requests per language and the installed voice that speaks them."""
    catalog = V.voice_catalog(read_table(spark, root, "system_voices"))
    return V.voice_usage_by_language(RQ.synthesize_requests(*_inputs(spark, root)), catalog)


def synthesis_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """The most speech-service attempts running at once in every hour, for sizing workers."""
    utc(spark)
    return RS.synthesis_concurrency(read_table(spark, root, "synth_results"))


def event_request_match(spark: SparkSession, root: str) -> DataFrame:
    """Logged events joined back to successful requests, with those on either side that have no partner."""
    base = run_folder(spark, "event_request_match")
    files = spread(spark.read.schema(EVENT_FILE_SCHEMA).parquet(table_path(root, "request_event_files")))
    sides = {"requests": M.request_side(RQ.outcomes(*_inputs(spark, root)).filter("reason = 'ok'")),
             "events": M.event_side(events(files, ["text", "processing_time", "timestamp"], keep=("folder", "file_name")))}
    for name, side in sides.items():  # each is used three times
        side.write.parquet(f"{base}/{name}")
    asked, logged = (spark.read.parquet(f"{base}/{name}") for name in sides)
    M.matches(asked, logged).write.parquet(f"{base}/pairs")
    result = M.with_unmatched(spark.read.parquet(f"{base}/pairs"), asked, logged)
    LOG.info("Requests and events matched: %s", M.match_counts(result).first().asDict())
    return result


def repair_event_history(spark: SparkSession, root: str) -> DataFrame:
    """A complete event history: every logged event once, and those of successful requests that were never logged.

    The run's folder holds it with all event fields in ``history``, partitioned by
    UTC date, and the events that lack a needed field in ``set_aside``.
    """
    base = run_folder(spark, "repair_event_history")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    successes = kept(RQ.outcomes(*_inputs(spark, root)).filter("reason = 'ok'"), "successes")
    files = spread(spark.read.schema(EVENT_FILE_SCHEMA).parquet(table_path(root, "request_event_files")))
    logged = kept(events(files.withColumn("body_hash", F.sha2(F.col("body").cast("binary"), 256)),
                         keep=("folder", "file_name", "written_at", "body_hash")), "logged")
    aside = kept(logged.filter(~M.is_whole()).drop("body_hash"), "set_aside")
    pairs = M.matches(M.request_side(successes), M.event_side(logged))
    history = M.repaired_history(logged, successes, pairs).withColumn("event_date", utc_day(epoch_timestamp("timestamp")))
    history.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{base}/history")
    LOG.info("Event history written to %s/history; %d events set aside", base, aside.count())
    return spark.read.parquet(f"{base}/history").select("origin", "request_key", "folder", "file_name", "timestamp", "text")


def forecast_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour expected in the coming week, after a test of the same method on the last seven days."""
    utc(spark)
    base = run_folder(spark, "forecast_request_volume")
    FC.hourly_requests(read_table(spark, root, "speech_requests")).write.parquet(f"{base}/hourly")
    hourly = spark.read.parquet(f"{base}/hourly")
    FC.tested_forecast(hourly).write.parquet(f"{base}/forecast")
    result = spark.read.parquet(f"{base}/forecast")
    LOG.info("Root mean square error of hourly requests: %s", FC.forecast_error(result, hourly).first().asDict())
    return result
