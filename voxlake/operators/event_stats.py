"""Per-minute, per-word, per-length and per-language statistics of events.

All inputs are typed event DataFrames (see ``voxlake.sources.event_files``).
Every aggregate here is an ordinary ``groupBy`` with map-side partial
aggregation, so a hot minute, word or language is combined inside each task
before the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions import text as X
from voxlake.functions.formats import exact_mean
from voxlake.functions.time import event_time, hour_start

BUCKET_WIDTH = 50


def minute_window(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Adds ``window`` (1-minute tumbling, UTC) from the whole seconds of an epoch column."""
    return df.withColumn("window", F.window(event_time(ts_col), "1 minute"))


def minute_stats(events: DataFrame) -> DataFrame:
    """Requests per minute with text-length and processing-time statistics (unrounded)."""
    w = minute_window(events.filter(F.col("timestamp").isNotNull()))
    return (w.groupBy("window")
            .agg(F.count(F.lit(1)).alias("requests_per_minute"),
                 F.avg("length").alias("avg_text_length"),
                 F.max("length").alias("max_text_length"),
                 F.min("length").alias("min_text_length"),
                 exact_mean("processing_time").alias("avg_processing_time_sec"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "requests_per_minute", "avg_text_length", "max_text_length",
                    "min_text_length", "avg_processing_time_sec"))


def minute_counts(events: DataFrame) -> DataFrame:
    w = minute_window(events.filter(F.col("timestamp").isNotNull()))
    return (w.groupBy("window").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "count"))


def words(events: DataFrame, *keys: str) -> DataFrame:
    """One row per word occurrence in ``text`` (with the ``keys`` columns kept)."""
    return (events.filter(F.col("text").isNotNull())
            .select(*keys, F.explode(X.tokens("text")).alias("word"))
            .filter(X.is_word("word")))


def word_frequency(events: DataFrame) -> DataFrame:
    return words(events).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def top_words(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word; a distributed top-k, not a full sort."""
    top = word_frequency(events).orderBy(F.desc("frequency"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "frequency")


def top_words_by_group(events: DataFrame, group: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words per group value, ties by word.

    The rank filter lets Spark keep only the top ``k`` rows per group inside
    each task before the shuffle (a window group limit), so a dominant group
    does not ship its whole vocabulary to one task.
    """
    counts = words(events, group).groupBy(group, "word").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy(group).orderBy(F.desc("frequency"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select(group, "rank", "word", "frequency"))


def length_bucket(length_col: str = "length", width: int = BUCKET_WIDTH):
    return (F.col(length_col) / F.lit(width)).try_cast("int")


def length_distribution(events: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """Histogram of ``length`` in buckets of ``width`` (0-49 -> 0), NULL bucket first."""
    return (events.select(length_bucket("length", width).alias("length_bucket"))
            .groupBy("length_bucket").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_first("length_bucket")))


def busiest_minutes(events: DataFrame, k: int = 10) -> DataFrame:
    stats = minute_stats(events)
    order = [F.desc("requests_per_minute"), F.asc("window_start")]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "window_start", "requests_per_minute", "avg_text_length",
                      "avg_processing_time_sec")


def with_language(events: DataFrame) -> DataFrame:
    """``language``: the selected language, with the service's read-time default 'en'."""
    return events.withColumn("language", F.coalesce(F.col("language_selected"), F.lit("en")))


def language_length_stats(events: DataFrame) -> DataFrame:
    return (with_language(events).groupBy("language")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("length").alias("avg_length"),
                 F.min("length").alias("min_length"),
                 F.max("length").alias("max_length"),
                 exact_mean("processing_time").alias("avg_processing_time")))


def usage_by_hour(events: DataFrame) -> DataFrame:
    e = (with_language(events).filter(F.col("timestamp").isNotNull())
         .withColumn("emotion", F.coalesce(F.col("emotion_selected"), F.lit("happy")))
         .withColumn("hour", hour_start(event_time("timestamp"))))
    return (e.groupBy("hour", "language", "emotion")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("characters")))


def text_script_by_language(events: DataFrame) -> DataFrame:
    e = with_language(events.filter(F.col("text").isNotNull()))
    return (e.select("language", X.first_letter_script("text").alias("script"),
                     X.code_points("text").alias("n"))
            .groupBy("language", "script")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("n").cast("long").alias("characters")))


def repeated_texts(events: DataFrame) -> DataFrame:
    """Texts held by two or more events, with their languages and time span.

    Grouping is by the exact text. A very common text (a greeting) is combined
    map-side like any other key; the language list is a distinct set, so its
    size is bounded by the number of languages, not of events.
    """
    return (events.filter(F.col("text").isNotNull())
            .groupBy("text")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.array_sort(F.collect_set("language_selected")).alias("languages"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .filter(F.col("events") >= 2)
            .select("text", "events", "languages", "first_timestamp", "last_timestamp",
                    X.code_points("text").alias("characters")))
