"""The usage dashboard: headline numbers, breakdowns, newest events, activity feed.

The dashboard applies read-time defaults to events: voice 'unknown', emotion
'happy', language 'en', speed and pitch 1.0, timestamp 0 for ordering. Means
are exact: lengths are summed as integers and speeds as exact decimals, then
rounded half-even, so the result does not depend on partitioning or row order.
Global scalars are attached with scalar subqueries of one-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions import text as X
from voxlake.functions.formats import exact_decimal, exact_mean, large_part, round_mean, round_split_mean
from voxlake.functions.time import epoch_timestamp, utc_day

# Read-time defaults of the dashboard for each breakdown dimension.
BREAKDOWN_DEFAULTS = {"voice": ("voice_selection", "unknown"),
                      "emotion": ("emotion_selected", "happy"),
                      "language": ("language_selected", "en")}



def newest_order() -> list[Column]:
    """Newest first: timestamp descending with NULL as 0, then request_id ascending."""
    return [F.desc(F.coalesce(F.col("timestamp"), F.lit(0.0))), F.asc_nulls_last("request_id")]


def dimension_rows(events: DataFrame, *keys: str) -> DataFrame:
    """One row per event and breakdown dimension: (keys..., dimension, value)."""
    pairs = [F.struct(F.lit(dim).alias("dimension"),
                      F.coalesce(F.col(src), F.lit(default)).alias("value"))
             for dim, (src, default) in BREAKDOWN_DEFAULTS.items()]
    return events.select(*keys, F.inline(F.array(*pairs)))


def breakdown_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Events per (keys..., dimension, value), all three dimensions in one pass."""
    return (dimension_rows(events, *keys)
            .groupBy(*keys, "dimension", "value").agg(F.count(F.lit(1)).alias("events")))


def newest(events: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest events (timestamp descending, NULL as 0, then request_id) with ``pos`` 1..k."""
    top = events.orderBy(*newest_order()).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*newest_order())))


TOTALS = "_all"  # dimension of the parts row that holds the totals


def dashboard_parts(events: DataFrame, recent: int = 10, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Mergeable partial state of the report, from one pass over the events; ``counts`` can be split by ``keys``.

    ``counts`` has one row per (dimension, value) with its event count, plus a
    ``_all`` row with the totals and exact sums; ``top`` holds the ``recent``
    newest events. Parts of disjoint event sets merge by :func:`merge_parts`,
    which is how the streaming report keeps itself current batch by batch.
    """
    dims = [F.struct(F.lit(dim).alias("dimension"),
                     F.coalesce(F.col(src), F.lit(default)).alias("value"),
                     F.lit(False).alias("is_total"))
            for dim, (src, default) in BREAKDOWN_DEFAULTS.items()]
    dims.append(F.struct(F.lit(TOTALS).alias("dimension"), F.lit(None).cast("string").alias("value"),
                         F.lit(True).alias("is_total")))
    rows = events.select(*keys, "length", "speed", "pitch", F.inline(F.array(*dims)))

    def total_only(c):
        return F.when(F.col("is_total"), c)

    counts = rows.groupBy(*keys, "dimension", "value").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(total_only(F.col("length"))).cast("long").alias("len_sum"),
        F.count(total_only(F.col("length"))).alias("len_n"),
        F.sum(total_only(exact_decimal(F.coalesce(F.col("speed"), F.lit(1.0))))).alias("speed_sum"),
        F.sum(total_only(large_part("speed"))).alias("speed_large"),
        F.sum(total_only(exact_decimal(F.coalesce(F.col("pitch"), F.lit(1.0))))).alias("pitch_sum"),
        F.sum(total_only(large_part("pitch"))).alias("pitch_large"))
    top = events.select("timestamp", "request_id").orderBy(*newest_order()).limit(recent)
    return counts, top


def merge_parts(a: tuple[DataFrame, DataFrame], b: tuple[DataFrame, DataFrame],
                recent: int = 10, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Parts of the union of two disjoint event sets."""
    counts = a[0].unionByName(b[0]).groupBy(*keys, "dimension", "value").agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("len_sum").cast("long").alias("len_sum"),
        F.sum("len_n").cast("long").alias("len_n"),
        F.sum("speed_sum").cast("decimal(38,10)").alias("speed_sum"),
        F.sum("speed_large").alias("speed_large"),
        F.sum("pitch_sum").cast("decimal(38,10)").alias("pitch_sum"),
        F.sum("pitch_large").alias("pitch_large"))
    top = a[1].unionByName(b[1]).orderBy(*newest_order()).limit(recent)
    return counts, top


def report_from_parts(counts: DataFrame, top: DataFrame) -> DataFrame:
    """The one-row report from its parts, in one aggregation over the small ``counts``.

    Empty input gives the zero row: counts 0, avg_text_length 0, NULL speed and
    pitch means, empty maps and an empty list.
    """
    ranked = top.withColumn("pos", F.row_number().over(Window.orderBy(*newest_order())))
    ids = ranked.select(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "request_id"))),
                    lambda s: s["request_id"])).scalar()
    return summaries(counts).withColumn("recent_request_ids", F.coalesce(ids, F.array().cast("array<string>")))


def summaries(counts: DataFrame, *keys: str) -> DataFrame:
    """Totals, rounded means and breakdown maps from ``counts``, for each of the ``keys``."""
    is_total = F.col("dimension") == TOTALS

    def total(c):
        return F.sum(F.when(is_total, F.col(c)))

    maps = [F.map_from_entries(F.collect_list(F.when(F.col("dimension") == d,
                                                     F.struct("value", "events"))))
            .alias(f"{d}_breakdown") for d in BREAKDOWN_DEFAULTS]
    agg = counts.groupBy(*keys).agg(
        F.coalesce(total("events"), F.lit(0)).cast("long").alias("total_requests"),
        total("len_sum").alias("len_sum"), total("len_n").alias("len_n"),
        total("speed_sum").alias("speed_sum"), total("pitch_sum").alias("pitch_sum"),
        total("speed_large").alias("speed_large"), total("pitch_large").alias("pitch_large"), *maps)
    return agg.select(
        *keys, "total_requests",
        F.coalesce(round_mean("len_sum", "len_n"), F.lit(0.0)).alias("avg_text_length"),
        round_split_mean("speed_sum", "speed_large", "total_requests").alias("avg_speed"),
        round_split_mean("pitch_sum", "pitch_large", "total_requests").alias("avg_pitch"),
        *[f"{d}_breakdown" for d in BREAKDOWN_DEFAULTS])


def dashboard_report(events: DataFrame, recent: int = 10) -> DataFrame:
    """One row: totals, rounded means, three breakdown maps and the newest request ids."""
    return report_from_parts(*dashboard_parts(events, recent))


def _label(c: str) -> Column:
    v = F.col(c)
    return F.when(v.isNull() | (v == ""), F.lit("N/A")).otherwise(v)


def activity_feed(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest events numbered down from the total, as the activity panel shows them."""
    total = events.select(F.count(F.lit(1))).scalar()
    top = newest(events, k)
    last = top.select(F.min_by("timestamp", "pos")).scalar()
    return top.select(
        (total - F.col("pos") + 1).cast("long").alias("entry_no"),
        "request_id",
        X.preview("text", 50).alias("preview"),
        _label("voice_selection").alias("voice"),
        _label("language_selected").alias("language"),
        _label("emotion_selected").alias("emotion"),
        F.col("file_size").alias("size"),
        epoch_timestamp(last).alias("last_request_time"))


def recent_by_folder(events: DataFrame, k: int = 10) -> DataFrame:
    """Each folder's ``k`` newest events with a text preview.

    The rank filter becomes a per-task group limit before the shuffle, so a
    busy folder sends at most ``k`` rows per task, not all its events.
    """
    w = Window.partitionBy("folder").orderBy(*newest_order())
    return (events.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("folder", "rank", "request_id", "timestamp",
                    X.preview("text", 50).alias("preview")))


def folder_dashboard(events: DataFrame) -> DataFrame:
    """Headline numbers per pod folder."""
    g = events.groupBy("folder").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.sum("length").alias("len_sum"), F.count("length").alias("len_n"),
        F.sum(exact_decimal(F.coalesce(F.col("speed"), F.lit(1.0)))).alias("speed_sum"),
        F.sum(large_part("speed")).alias("speed_large"),
        exact_mean("processing_time").alias("avg_processing_time"),
        F.count(F.when(F.col("is_legacy"), 1)).alias("legacy_events"),
        F.max("timestamp").alias("newest_timestamp"))
    return g.select(
        "folder", "total_requests",
        F.coalesce(round_mean("len_sum", "len_n"), F.lit(0.0)).alias("avg_text_length"),
        round_split_mean("speed_sum", "speed_large", "total_requests").alias("avg_speed"),
        "avg_processing_time", "legacy_events", "newest_timestamp")


def event_day(ts_col: str = "timestamp") -> Column:
    """UTC date of an epoch-seconds column (NULL stays NULL)."""
    return utc_day(epoch_timestamp(ts_col))


def daily_breakdowns(events: DataFrame) -> DataFrame:
    """The three breakdowns per UTC day, in one pass."""
    return breakdown_counts(events.withColumn("day", event_day()), "day")


__all__ = ["dashboard_report", "dashboard_parts", "merge_parts", "report_from_parts", "activity_feed", "recent_by_folder", "folder_dashboard",
           "daily_breakdowns", "breakdown_counts", "dimension_rows", "newest"]
