"""Batch reports over the event folders (the ``event_files`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxlake.operators import approx as A
from voxlake.operators import assets as AS
from voxlake.operators import dashboard as D
from voxlake.operators import event_quality as Q
from voxlake.operators import event_stats as S
from voxlake.operators import latency as L
from voxlake.plans.common import event_table, utc
from voxlake.sources.event_files import event_variants
from voxlake.sources.tables import read_table


def minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC minute with text-length and processing-time statistics."""
    ev = event_table(spark, root, ["timestamp", "length", "processing_time"], keep=())
    return S.minute_stats(ev)


def word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word (three or more letters a-z) in event texts."""
    return S.word_frequency(event_table(spark, root, ["text"], keep=()))


def length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of event text lengths in buckets of fifty characters."""
    return S.length_distribution(event_table(spark, root, ["length"], keep=()))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words in event texts."""
    return S.top_words(event_table(spark, root, ["text"], keep=()), 10)


def busiest_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest minutes with their statistics."""
    ev = event_table(spark, root, ["timestamp", "length", "processing_time"], keep=())
    return S.busiest_minutes(ev, 10)


def top_words_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent words per selected language."""
    ev = S.with_language(event_table(spark, root, ["text", "language_selected"], keep=()))
    return S.top_words_by_group(ev, "language", 5)


def language_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per selected language: events, length statistics, mean processing time."""
    ev = event_table(spark, root, ["language_selected", "length", "processing_time"], keep=())
    return S.language_length_stats(ev)


def usage_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly events and characters by language and emotion."""
    ev = event_table(spark, root, ["timestamp", "language_selected", "emotion_selected", "length"],
                     keep=())
    return S.usage_by_hour(ev)


def text_script_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Selected language crossed with the script of the text's first letter."""
    return S.text_script_by_language(event_table(spark, root, ["text", "language_selected"], keep=()))


def repeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts synthesized more than once: candidates for reusing stored audio."""
    ev = event_table(spark, root, ["text", "language_selected", "timestamp"], keep=())
    return S.repeated_texts(ev)


# --- dashboard -----------------------------------------------------------------

DASHBOARD_FIELDS = ["timestamp", "request_id", "length", "speed", "pitch",
                    "voice_selection", "emotion_selected", "language_selected"]


def dashboard_report(spark: SparkSession, root: str) -> DataFrame:
    """The usage dashboard: totals, means, breakdowns and the ten newest request ids."""
    return D.dashboard_report(event_table(spark, root, DASHBOARD_FIELDS, keep=()), 10)


def dashboard_activity_feed(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's five-row activity panel."""
    ev = event_table(spark, root, ["timestamp", "request_id", "text", "voice_selection",
                                   "language_selected", "emotion_selected", "file_size"], keep=())
    return D.activity_feed(ev, 5)


def recent_events_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Each pod folder's ten newest events with a text preview."""
    ev = event_table(spark, root, ["timestamp", "request_id", "text"], keep=("folder",))
    return D.recent_by_folder(ev, 10)


def folder_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline numbers per pod folder."""
    ev = event_table(spark, root, ["length", "speed", "processing_time", "timestamp"],
                     keep=("folder",), legacy_flag=True)
    return D.folder_dashboard(ev)


def daily_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Voice, emotion and language breakdowns per UTC day, in one pass."""
    ev = event_table(spark, root, ["timestamp", "voice_selection", "emotion_selected",
                                   "language_selected"], keep=())
    return D.daily_breakdowns(ev)


# --- data quality ----------------------------------------------------------------

def corrupt_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Every event file the reports cannot use, with the reason."""
    utc(spark)
    return Q.corrupt_event_files(read_table(spark, root, "event_files"))


def duplicate_event_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Event bodies stored under more than one file name."""
    utc(spark)
    rows = event_variants(read_table(spark, root, "event_files"),
                          keep=("folder", "written_at", "body"))
    return Q.duplicate_event_bodies(rows)


def event_field_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which top-level fields stored events carry, per folder and layout."""
    utc(spark)
    return Q.event_field_usage(event_variants(read_table(spark, root, "event_files"),
                                              keep=("folder",)))


def layout_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily split between the current and legacy event layouts and voice providers."""
    utc(spark)
    return Q.layout_share_daily(event_variants(read_table(spark, root, "event_files"), keep=()))


def datetime_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The local time offset each pod wrote into ``datetime``."""
    return Q.datetime_offsets(event_table(spark, root, ["timestamp", "datetime"], keep=("folder",)))


def event_local_times(spark: SparkSession, root: str, zone: str = "Asia/Kolkata") -> DataFrame:
    """Each event's local date-time and time of day in ``zone``, checked against ``datetime``."""
    ev = event_table(spark, root, ["timestamp", "datetime"], keep=("folder", "file_name"))
    return Q.event_local_times(ev, zone)


def late_events_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Minutes revised by files written more than ten minutes after the event."""
    ev = event_table(spark, root, ["timestamp"], keep=("written_at",))
    return Q.late_events_by_minute(ev)


def folder_event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per pod, the longest silence between consecutive events."""
    return Q.folder_event_gaps(event_table(spark, root, ["timestamp"], keep=("folder",)))


# --- latency and estimates -----------------------------------------------------

def latency_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-language least-squares fit of processing time on text length."""
    ev = event_table(spark, root, ["length", "processing_time", "language_selected"], keep=())
    return L.latency_model(ev)


def latency_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Events far slower than usual for their language (over three standard deviations)."""
    ev = event_table(spark, root, ["processing_time", "language_selected"],
                     keep=("folder", "file_name"))
    return L.latency_outliers(ev)


def approx_distinct_texts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct texts per day, to size an audio cache."""
    return A.approx_distinct_texts_daily(event_table(spark, root, ["timestamp", "text"], keep=()))


def approx_processing_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly median and tail processing times."""
    ev = event_table(spark, root, ["timestamp", "processing_time"], keep=())
    return A.approx_processing_time_quantiles(ev)


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent words."""
    return A.approx_top_words(event_table(spark, root, ["text"], keep=()), 20)


def asset_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Events without stored audio and stored audio without events, by asset stem."""
    ev = event_table(spark, root, ["filename"], keep=())
    return AS.asset_reconciliation(ev, read_table(spark, root, "audio_files"))
