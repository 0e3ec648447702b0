"""One-pass, bounded-memory estimates for monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.functions.time import epoch_timestamp, hour_start, minute_start, utc_day
from voxlake.operators.event_stats import words

QUANTILES = (0.5, 0.95, 0.99)


def approx_distinct_texts_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events per UTC day and a HyperLogLog++ estimate of their distinct texts."""
    e = events.filter(F.col("timestamp").isNotNull() & F.col("text").isNotNull())
    return (e.groupBy(utc_day(epoch_timestamp("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("text", rsd).cast("double").alias("distinct_texts")))


def approx_processing_time_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Hourly processing-time quantiles from a mergeable quantile sketch."""
    e = events.filter(F.col("timestamp").isNotNull() & F.col("processing_time").isNotNull())
    q = F.percentile_approx("processing_time", list(QUANTILES), accuracy)
    return (e.groupBy(hour_start(epoch_timestamp("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("hour", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def approx_top_words(events: DataFrame, k: int = 20, tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent words with estimated counts, from a summary of at most ``tracked`` words.

    Every task keeps such a summary and these are merged, so memory does not grow
    with the vocabulary. Counts are exact while the words fit; after that each is
    off by a few words in ``tracked`` at most.
    """
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked))
    return words(events).agg(top.alias("top")).select(F.inline("top")).toDF("word", "frequency").select(
        "word", F.col("frequency").cast("double").alias("frequency"))


#: Size of a latency summary: ranks are off by less than 0.005.
SKETCH_SIZE = 1000


def latency_sketches(events: DataFrame) -> DataFrame:
    """One summary of the processing times of each UTC minute, of bounded size: ``minute``, ``events``, ``sketch``."""
    known = events.filter(F.col("timestamp").isNotNull() & F.col("processing_time").isNotNull())
    return known.groupBy(minute_start(epoch_timestamp("timestamp")).alias("minute")).agg(
        F.count("*").alias("events"), F.kll_sketch_agg_double("processing_time", SKETCH_SIZE).alias("sketch"))


def merge_latency(sketches: DataFrame, *keys: str) -> DataFrame:
    """One summary for each of the ``keys``, from those of minutes or longer times."""
    return sketches.groupBy(*keys).agg(F.sum("events").alias("events"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def latency_quantiles(sketches: DataFrame) -> DataFrame:
    """Summaries read out: the median and the tail in place of ``sketch``."""
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"p{round(q * 100)}") for q in QUANTILES]
    return sketches.select("*", *found).drop("sketch")
