"""Stored audio: inventory, daily storage, download lookups and event reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions import json as J
from voxlake.functions.formats import mime_type, size_label
from voxlake.functions.time import utc_day
from voxlake.operators.requests import MIN_AUDIO_BYTES


def stem(file_name: str = "file_name") -> Column:
    """Name up to, not including, its last '.'; the whole name when it has none."""
    c = F.col(file_name)
    return F.when(c.contains("."), F.regexp_extract(c, r"(?s)^(.*)\.[^.]*$", 1)).otherwise(c)


def extension(file_name: str = "file_name") -> Column:
    c = F.col(file_name)
    return F.when(c.contains("."), F.substring_index(c, ".", -1)).otherwise(F.lit(""))


def detected_format(head: str = "head") -> Column:
    """Container format from the file's first bytes."""
    h = F.col(head)
    return (F.when((F.substring(h, 1, 3) == F.unhex(F.lit("494433")))
                   | (F.substring(h, 1, 2) == F.unhex(F.lit("FFFB"))), "mp3")
            .when((F.substring(h, 1, 4) == F.unhex(F.lit("52494646")))
                  & (F.substring(h, 9, 4) == F.unhex(F.lit("57415645"))), "wav")
            .when(F.substring(h, 1, 4) == F.unhex(F.lit("464F524D")), "aiff")
            .otherwise("unknown"))


def audio_asset_inventory(audio: DataFrame) -> DataFrame:
    return audio.select(
        "file_name", stem().alias("stem"), extension().alias("extension"), "size_bytes",
        (F.col("size_bytes") > MIN_AUDIO_BYTES).alias("valid"),
        size_label("size_bytes").alias("size_label"),
        mime_type("file_name").alias("mime_type"), detected_format().alias("format"))


def audio_storage_daily(audio: DataFrame) -> DataFrame:
    return (audio.groupBy(utc_day("modified_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("size_bytes").alias("total_bytes"),
                 F.count(F.when(F.col("size_bytes") <= MIN_AUDIO_BYTES, 1)).alias("invalid_files"),
                 F.count(F.when(F.col("file_name").endswith(".wav"), 1)).alias("wav_files"),
                 F.max("size_bytes").alias("largest_bytes")))


def _matches(downloads: DataFrame, audio: DataFrame) -> DataFrame:
    """Downloads with the stored file of exactly the requested name (file names are unique)."""
    files = audio.select("file_name", F.col("size_bytes").alias("match_size"),
                         F.lit(True).alias("found"))
    return (downloads.join(files, "file_name", "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))


def serve_downloads(downloads: DataFrame, audio: DataFrame) -> DataFrame:
    """One answer per download request: found with media type and size, or 404."""
    m = _matches(downloads, audio)
    return m.select("download_id", "file_name", "found",
                    F.when(F.col("found"), 200).otherwise(404).alias("status"),
                    F.when(F.col("found"), mime_type("file_name")).alias("mime_type"),
                    F.col("match_size").alias("size_bytes"))


def download_hit_rate_daily(downloads: DataFrame, audio: DataFrame) -> DataFrame:
    m = _matches(downloads, audio)
    g = (m.groupBy(utc_day("requested_at").alias("day"))
         .agg(F.count(F.lit(1)).alias("requests"),
              F.count(F.when(F.col("found"), 1)).alias("found"),
              F.count(F.when(~F.col("found"), 1)).alias("not_found")))
    return g.withColumn("hit_rate", F.col("found") / F.col("requests"))


def top_downloaded_files(downloads: DataFrame, audio: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested names; the lookup runs on those ``k`` names only."""
    order = [F.desc("requests"), F.asc("file_name")]
    top = (downloads.groupBy("file_name").agg(F.count(F.lit(1)).alias("requests"))
           .orderBy(*order).limit(k))
    m = _matches(top, audio)
    return m.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "file_name", "requests", "found", F.col("match_size").alias("size_bytes"))


def asset_reconciliation(events: DataFrame, audio: DataFrame) -> DataFrame:
    """Per asset stem: events naming it, stored files with it, and whether either is missing."""
    ev = (events.filter(F.col("filename").isNotNull())
          .groupBy(F.col("filename").alias("stem")).agg(F.count(F.lit(1)).alias("events")))
    files = (audio.groupBy(stem().alias("stem"))
             .agg(F.count(F.lit(1)).alias("audio_files"), F.sum("size_bytes").alias("audio_bytes")))
    j = ev.join(files, "stem", "full_outer")
    e, a = F.coalesce("events", F.lit(0)), F.coalesce("audio_files", F.lit(0))
    return j.select("stem", e.cast("long").alias("events"), a.cast("long").alias("audio_files"),
                    "audio_bytes",
                    F.when((e > 0) & (a > 0), "ok").when(e > 0, "missing_audio")
                    .otherwise("orphan_audio").alias("status"))


def overwritten_audio(event_rows: DataFrame) -> DataFrame:
    """Events whose stored audio a later event of the same folder replaced under the same file name.

    ``event_rows`` has ``folder`` and the body as VARIANT ``event``. The older
    layout, which has a ``service`` field, never replaces files. Copies of an
    event count once, at their earliest time.
    """
    named = event_rows.select(
        "folder", J.has_field("event", "service").alias("older"), J.field("event", "timestamp", "double").alias("timestamp"),
        *[J.field("event", f, "string").alias(f) for f in ("filename", "request_id")]).filter(
        "not older and filename is not null and request_id is not null and timestamp is not null")
    single = named.groupBy("folder", "filename", "request_id").agg(F.min("timestamp").alias("timestamp"))
    whole = Window.partitionBy("folder", "filename")
    order = whole.orderBy("timestamp", "request_id")
    event = F.struct("timestamp", "request_id")
    return single.withColumns({
        "next": F.lead(event).over(order), "last": F.max(event).over(whole),
    }).filter("next is not null").select(
        "folder", "filename", "request_id", "timestamp", F.col("next.request_id").alias("replaced_by"),
        F.col("next.timestamp").alias("replaced_at"), F.col("last.request_id").alias("now_plays"))


def last_uses(audio: DataFrame, downloads: DataFrame) -> DataFrame:
    """``file_name``, ``size_bytes`` and ``last_used`` of every stored file: its latest download, or its writing if that is later."""
    asked = downloads.groupBy("file_name").agg(F.max("requested_at").alias("asked"))
    return audio.join(asked, "file_name", "left").select(
        "file_name", F.coalesce("size_bytes", F.lit(0)).alias("size_bytes"), F.greatest("modified_at", "asked").alias("last_used"))


def in_order_of_use(used: DataFrame) -> DataFrame:
    """``last_uses`` cut into ranges of about equal length, numbered by ``part``; to be written before it is used."""
    return used.repartitionByRange("last_used", "file_name").withColumn("part", F.spark_partition_id())


def files_to_delete(ordered: DataFrame, budget: int | None = None) -> DataFrame:
    """The files to delete, least recently used first, until those left hold at most ``budget`` bytes (half of all by default).

    ``ordered`` is a written ``in_order_of_use``. Each range adds up its own files
    on top of the totals of the ranges before it, so no task sorts all files.
    ``bytes_left`` is what remains once a file and all before it are gone.
    """
    parts = ordered.groupBy("part").agg(F.sum("size_bytes").alias("bytes"))
    total = parts.agg(F.sum("bytes")).first()[0] or 0
    budget = total // 2 if budget is None else budget
    # One row for each range.
    before = F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes")
    touched = parts.select("part", (F.lit(total) - before).alias("bytes_there")).filter(F.col("bytes_there") > budget)
    so_far = F.sum("size_bytes").over(Window.partitionBy("part").orderBy("last_used", "file_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return ordered.join(touched, "part").withColumn("bytes_left", F.col("bytes_there") - so_far).filter(
        F.col("bytes_left") + F.col("size_bytes") > budget).select("file_name", "last_used", "size_bytes", "bytes_left")
