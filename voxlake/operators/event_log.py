"""The older JSON-lines event log, read in file order (``line_no``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions import json as J
from voxlake.functions import text as X
from voxlake.functions.formats import round_mean

CHUNK_LINES = 100_000


def kept_lines(log: DataFrame) -> DataFrame:
    """Non-blank lines with their parsed value (``event``)."""
    return (log.filter(~X.is_blank("line"))
            .select("line_no", "line", J.single_json("line").alias("event")))


def checked_events(log: DataFrame) -> DataFrame:
    """Kept lines with ``_one``: 1 for an event, and a job failure for a line that is not
    one JSON object. Summing ``_one`` counts the events and forces every line's check."""
    k = kept_lines(log)
    return k.withColumn("_one", F.when(J.is_object("event"), F.lit(1)).otherwise(
        F.raise_error(F.concat(F.lit("event log line "), F.col("line_no").cast("string"),
                               F.lit(" is not a JSON object")))))


def log_report(log: DataFrame, tail: int = 10) -> DataFrame:
    """Event count, rounded mean text length and the last ``tail`` events in file order."""
    ev = checked_events(log).withColumn("length", J.field("event", "length", "int"))
    stats = ev.agg(F.coalesce(F.sum("_one"), F.lit(0)).cast("long").alias("total_requests"),
                   F.sum("length").alias("s"), F.count("length").alias("n"))
    total = stats.select("total_requests").scalar()
    avg_len = stats.select(F.coalesce(round_mean("s", "n"), F.lit(0.0))).scalar()
    last = ev.orderBy(F.desc("line_no")).limit(tail)
    rows = last.select(
        F.row_number().over(Window.orderBy("line_no")).cast("int").alias("position"),
        "line_no", J.field("event", "request_id", "string").alias("request_id"),
        J.field("event", "text", "string").alias("text"),
        J.field("event", "timestamp", "double").alias("timestamp"))
    zero = stats.filter(F.col("total_requests") == 0).select(
        F.lit(0).alias("position"), F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("request_id"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("double").alias("timestamp"))
    return (rows.unionByName(zero)
            .select("*", total.alias("total_requests"), avg_len.alias("avg_text_length")))


def previous_kept_line(lines: DataFrame, chunk: int = CHUNK_LINES) -> DataFrame:
    """Each kept line with the line_no and text of the kept line before it.

    Lines are ordered in chunks of ``chunk`` line numbers: the predecessor is
    found inside the chunk, and for a chunk's first line it is the last line of
    the nearest earlier non-empty chunk. No task ever sorts the whole log, and
    the one that orders the chunks sees only their numbers.
    """
    d = lines.withColumn("_chunk", F.floor(F.col("line_no") / chunk))
    w = Window.partitionBy("_chunk").orderBy("line_no")
    d = (d.withColumn("previous_line_no", F.lag("line_no").over(w))
         .withColumn("previous_line", F.lag("line").over(w)))
    ends = d.groupBy("_chunk").agg(F.max(F.struct("line_no", "line")).alias("_last"))
    order = d.select("_chunk").distinct().withColumn("_earlier", F.lag("_chunk").over(Window.orderBy("_chunk")))
    before = order.join(ends.select(F.col("_chunk").alias("_earlier"), F.col("_last").alias("_before")), "_earlier")
    j = d.join(before.select("_chunk", "_before"), "_chunk", "left")
    first = F.col("previous_line_no").isNull()
    return j.select(
        "line_no", "line", "event",
        F.when(first, F.col("_before.line_no")).otherwise(F.col("previous_line_no"))
        .alias("previous_line_no"),
        F.when(first, F.col("_before.line")).otherwise(F.col("previous_line"))
        .alias("previous_line"))


def log_duplicates(log: DataFrame) -> DataFrame:
    """Kept lines whose text equals the kept line right before them."""
    p = previous_kept_line(kept_lines(log))
    return (p.filter(F.col("line") == F.col("previous_line"))
            .select("line_no", "previous_line_no",
                    J.field("event", "request_id", "string").alias("request_id")))
