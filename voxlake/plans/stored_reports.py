"""Reports kept current from stored summaries, so that a run reads new event files only.

A run leaves the names of its files, so files that come again are not counted
twice. It merges what they bring into the stored summaries of their days or
minutes and writes those anew; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.functions.time import utc_day
from voxlake.operators import approx as A
from voxlake.operators import dashboard as D
from voxlake.plans.common import utc
from voxlake.session import run_folder
from voxlake.sources.event_files import events
from voxlake.sources.run_store import RunStore, newest_rows
from voxlake.sources.tables import read_table

NAMES = "folder string, file_name string"
DAYS = ("day date, dimension string, value string, events long, len_sum long, len_n long, speed_sum decimal(38,10), "
        "speed_large double, pitch_sum decimal(38,10), pitch_large double, runs long")
NEWEST = "timestamp double, request_id string"
MINUTES = "minute timestamp, events long, sketch binary"
DASHBOARD_FIELDS = ["timestamp", "request_id", "length", "speed", "pitch", "voice_selection", "emotion_selected", "language_selected"]


def _new_files(store: RunStore, files: DataFrame) -> DataFrame:
    return files.join(store.read("files", NAMES), ["folder", "file_name"], "left_anti")


def refresh_dashboard(spark: SparkSession, files: DataFrame, out: str) -> int:
    """Add event files to the daily totals at ``out``; returns the number of files that were new."""
    store = RunStore(utc(spark), out)
    new, run = _new_files(store, files), store.begin()
    added = run.write("files", new.select("folder", "file_name")).count()
    if not added:
        return 0
    # The dashboard's totals by day, and the newest events of all.
    found = events(new, DASHBOARD_FIELDS, keep=()).withColumn("day", D.event_day())
    counts, top = D.dashboard_parts(found, 10, "day")
    days = run.write("new_days", counts)
    stored = newest_rows(store.read("days", DAYS), "day").drop("run")
    touched = stored.alias("s").join(days.select("day").distinct().alias("d"), F.col("s.day").eqNullSafe(F.col("d.day")), "left_semi")
    last = store.complete_runs()[-1:]
    merged, newest = D.merge_parts((touched.drop("runs"), store.read("newest", NEWEST, last).drop("run")), (days, top), 10, "day")
    runs = touched.filter(F.col("dimension") == D.TOTALS).select(F.col("day").alias("_day"), F.col("runs").alias("_runs"))
    merged = merged.join(runs, F.col("day").eqNullSafe(F.col("_day")), "left").withColumn("runs", F.coalesce("_runs", F.lit(0)) + 1)
    run.write("days", merged.drop("_day", "_runs"))
    run.write("newest", newest)
    run.commit()
    return added


def stored_days(spark: SparkSession, out: str) -> DataFrame:
    """The dashboard's numbers for each UTC day, and how many runs brought events for it."""
    days = newest_rows(RunStore(spark, out).read("days", DAYS), "day")
    runs = days.filter(F.col("dimension") == D.TOTALS).select(F.col("day").alias("_day"), "runs")
    return D.summaries(days, "day").join(runs, F.col("day").eqNullSafe(F.col("_day"))).drop("_day")


def stored_dashboard(spark: SparkSession, out: str) -> DataFrame:
    """The whole usage dashboard from the stored totals."""
    store = RunStore(spark, out)
    days = newest_rows(store.read("days", DAYS), "day").drop("run", "runs", "day")
    newest = store.read("newest", NEWEST, store.complete_runs()[-1:]).drop("run")
    return D.report_from_parts(*D.merge_parts((days, newest), (days.limit(0), newest.limit(0))))


def refresh_dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily dashboard totals after the event files came in four runs, the last three with the files of one date each."""
    out, files = run_folder(spark, "refresh_dashboard_totals"), read_table(utc(spark), root, "event_files")
    written = utc_day("written_at")
    dates = sorted(r[0] for r in files.select(written).distinct().orderBy(written.desc()).limit(3).collect() if r[0])
    for lot in [files.filter(written < dates[0]), *[files.filter(written == date) for date in dates]] if dates else []:
        refresh_dashboard(spark, lot, out)
    return stored_days(spark, out).select(
        "day", "total_requests", "avg_text_length", "avg_speed", "avg_pitch", "voice_breakdown", "runs")


def add_latencies(spark: SparkSession, files: DataFrame, out: str) -> int:
    """Add event files to the summaries per minute at ``out``; returns the number of files that were new."""
    store = RunStore(utc(spark), out)
    new, run = _new_files(store, files), store.begin()
    added = run.write("files", new.select("folder", "file_name")).count()
    if added:
        fresh = run.write("new_minutes", A.latency_sketches(events(new, ["timestamp", "processing_time"], keep=())))
        stored = newest_rows(store.read("minutes", MINUTES), "minute").drop("run").join(fresh.select("minute"), "minute", "left_semi")
        run.write("minutes", A.merge_latency(stored.unionByName(fresh), "minute"))
        run.commit()
    return added


def latencies(spark: SparkSession, out: str) -> DataFrame:
    """The stored summary of every minute; filter on ``minute`` and merge them for any period."""
    return newest_rows(RunStore(spark, out).read("minutes", MINUTES), "minute").drop("run")


def latency_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail processing times of every UTC day, week and month, from summaries of single minutes."""
    out = run_folder(spark, "latency_by_period")
    add_latencies(spark, read_table(utc(spark), root, "event_files"), out)
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "minute").alias("period_start")) for p in ("day", "week", "month")])
    dated = latencies(spark, out).select("events", "sketch", F.inline(periods))
    return A.latency_quantiles(A.merge_latency(dated, "period", "period_start"))
