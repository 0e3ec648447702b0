"""Data-quality views of the event folders: rejects, copies, schema use, clocks, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions import json as J
from voxlake.functions.rows import keep_rows
from voxlake.functions.time import epoch_seconds, epoch_timestamp, event_time, minute_start, \
    utc_day, whole_seconds, local_text
from voxlake.sources.event_files import with_verdict

LATE_AFTER_SECONDS = 600
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def corrupt_event_files(files: DataFrame) -> DataFrame:
    """Every event-file row that is not an event, with the first reason that applies."""
    r = with_verdict(files, ("folder", "file_name", "written_at", "body"))
    return (keep_rows(r.select("folder", "file_name", "reason", F.length("body").alias("body_chars"),
                               "written_at"), F.col("reason").isNotNull()))


def duplicate_event_bodies(event_rows: DataFrame) -> DataFrame:
    """Bodies stored by two or more event files.

    Rows are grouped by two independent digests of the body (MD5 and SHA-256)
    rather than the body itself, so the shuffle moves 48 bytes per file instead
    of whole bodies; the folder list is a distinct set bounded by the pod count.
    """
    keyed = event_rows.select(
        F.md5("body").alias("body_md5"), F.sha2("body", 256).alias("body_sha256"),
        J.field("event", "request_id", "string").alias("request_id"), "folder", "written_at")
    return (keyed.groupBy("body_md5", "body_sha256")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("request_id").alias("request_id"),
                 F.array_sort(F.collect_set("folder")).alias("folders"),
                 F.min("written_at").alias("first_written_at"),
                 F.max("written_at").alias("last_written_at"))
            .filter(F.col("copies") >= 2)
            .select("body_md5", "request_id", "copies", "folders",
                    "first_written_at", "last_written_at"))


def layout(event_col: str = "event"):
    return F.when(J.has_field(event_col, "service"), "legacy").otherwise("current")


def event_field_usage(event_rows: DataFrame) -> DataFrame:
    """Per folder, layout and top-level field: events having it and how many hold JSON null."""
    fields = event_rows.select("folder", layout().alias("layout"),
                               F.explode(J.object_fields("event")).alias("field", "value"))
    return (fields.groupBy("folder", "layout", "field")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.is_variant_null("value"), 1)).alias("null_values")))


def layout_share_daily(event_rows: DataFrame) -> DataFrame:
    e = event_rows.select(
        utc_day(epoch_timestamp(J.field("event", "timestamp", "double"))).alias("day"),
        layout().alias("layout"),
        J.field("event", "voice_provider", "string").alias("voice_provider"))
    return e.groupBy("day", "layout", "voice_provider").agg(F.count(F.lit(1)).alias("events"))


def datetime_offsets(events: DataFrame) -> DataFrame:
    """The local-time offset each folder wrote into ``datetime``, in whole minutes."""
    local = F.try_to_timestamp(F.col("datetime"), F.lit(DATETIME_PATTERN))
    e = events.filter(F.col("timestamp").isNotNull()
                      & F.col("datetime").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"))
    diff = (F.unix_seconds(local) - whole_seconds("timestamp")).cast("decimal(20,0)")
    offset = F.round(diff / F.lit(60), 0).cast("int")
    return (e.select("folder", "timestamp", local.alias("local"), offset.alias("offset_minutes"))
            .filter(F.col("local").isNotNull() & F.col("offset_minutes").isNotNull())
            .groupBy("folder", "offset_minutes")
            .agg(F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_timestamp")))


def event_local_times(events: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    """Local date-time and 12-hour time of day of each event in ``zone``."""
    e = events.filter(F.col("timestamp").isNotNull())
    t = event_time("timestamp")
    local = local_text(t, zone, DATETIME_PATTERN)
    return e.select("folder", "file_name", local.alias("local_datetime"),
                    local_text(t, zone, "h:mm:ss a").alias("time_of_day"),
                    F.coalesce(F.col("datetime") == local, F.lit(False)).alias("matches_stored"))


def late_events_by_minute(events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Minutes holding at least one file written more than ``late_after`` seconds after its event."""
    e = events.filter(F.col("timestamp").isNotNull()).select(
        minute_start(event_time("timestamp")).alias("window_start"),
        (epoch_seconds("written_at") - F.col("timestamp")).alias("lag"))
    return (e.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("lag") > late_after, 1)).alias("late_events"),
                 F.max("lag").alias("max_lag_seconds"))
            .filter(F.col("late_events") > 0))


def folder_event_gaps(events: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Per folder: events, time span and the longest silence between consecutive events.

    Two levels keep every sort small even when one folder holds most events:
    gaps are first found inside (folder, time chunk) groups, then between the
    chunk summaries of each folder, whose number grows with time, not traffic.
    """
    e = (events.filter(F.col("timestamp").isNotNull())
         .select("folder", "timestamp",
                 F.floor(F.col("timestamp") / chunk_seconds).alias("chunk")))
    w_in = Window.partitionBy("folder", "chunk").orderBy("timestamp")
    prev = F.lag("timestamp").over(w_in)
    inner = e.select("folder", "chunk", "timestamp",
                     F.struct((prev - F.col("timestamp")).alias("neg_gap"),
                              prev.alias("start")).alias("cand"))
    chunks = inner.groupBy("folder", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
        F.min(F.when(F.col("cand.start").isNotNull(), F.col("cand"))).alias("best"))
    w_c = Window.partitionBy("folder").orderBy("chunk")
    prev_hi = F.lag("hi").over(w_c)
    boundary = F.when(prev_hi.isNotNull(),
                      F.struct((prev_hi - F.col("lo")).alias("neg_gap"), prev_hi.alias("start")))
    cand = chunks.select("folder", "n", "lo", "hi", F.least("best", boundary).alias("best"))
    per = cand.groupBy("folder").agg(
        F.sum("n").alias("events"), F.min("lo").alias("first_timestamp"),
        F.max("hi").alias("last_timestamp"), F.min("best").alias("best"))
    return per.select(
        "folder", "events", "first_timestamp", "last_timestamp",
        (F.lit(0.0) - F.col("best.neg_gap")).alias("max_gap_seconds"),
        F.col("best.start").alias("gap_start"))
