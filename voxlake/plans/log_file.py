"""Following a JSON-lines event log on disk: each run reads what was appended since the last one."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.functions import json as J
from voxlake.functions import text as X
from voxlake.functions.formats import round_mean
from voxlake.plans.common import utc
from voxlake.sources.files import open_root
from voxlake.sources.run_store import RunStore

EVENTS = "byte_offset long, request_id string, timestamp double, text string, length int"
REJECTED = "byte_offset long, line string"
#: Bytes of the file that one task looks for lines in.
PART = 8 << 20
READ = 4 << 20


def lines_from(spark: SparkSession, path: str, start: int, part: int = PART) -> DataFrame:
    """The finished lines of a file from the byte ``start`` on, which begins a line: ``byte_offset`` and ``line``.

    A line belongs to the part of the file that holds its first byte. Only a line
    feed ends a line; what follows the last one is left for later.
    """
    system, place = open_root(path)
    size = system.get_file_info(place).size or 0
    parts = max(0, -(-(size - start) // part))

    def read(batches):
        own, name = open_root(path)
        for number in (n for batch in batches for n in batch.column("id").to_pylist()):
            begin, end = start + number * part, min(size, start + (number + 1) * part)
            with own.open_input_file(name) as file:
                # The byte before tells whether a line starts right here.
                at = begin - 1 if number else begin
                file.seek(at)
                rest, first = b"", bool(number)
                while at < end:
                    data = file.read(min(READ, size - at - len(rest)))
                    if not data:
                        break
                    *whole, rest = (rest + data).split(b"\n")
                    offsets, lines = [], []
                    for line in whole:
                        if not first and at < end:
                            offsets.append(at)
                            lines.append(line)
                        first, at = False, at + len(line) + 1
                    if lines:
                        yield pa.RecordBatch.from_arrays([pa.array(offsets), pa.array(lines, pa.binary())], names=["byte_offset", "content"])

    return spark.range(0, parts, 1, max(1, parts)).mapInArrow(read, "byte_offset long, content binary").select(
        "byte_offset", F.col("content").cast("string").alias("line"), F.octet_length("content").alias("size"))


def follow_log(spark: SparkSession, path: str, out: str) -> int:
    """Add the log's new events to the store at ``out``; returns the number of lines that were read."""
    store = RunStore(utc(spark), out)
    start = store.read("position", "next long").agg(F.coalesce(F.max("next"), F.lit(0))).first()[0]
    run = store.begin()
    kinds = {"request_id": "string", "timestamp": "double", "text": "string", "length": "int"}
    # Each line is parsed once, by the task that reads it.
    parsed = lines_from(spark, path, start).select("byte_offset", "size", "line", J.single_json("line").alias("event"))
    kind = F.when(J.is_object("event"), "event").when(~X.is_blank("line"), "rejected").otherwise("blank")
    judged = parsed.select("*", kind.alias("kind"))
    lines = run.write("lines", judged.select(
        "byte_offset", "size", "kind", F.when(F.col("kind") == "rejected", F.col("line")).alias("line"),
        *[J.field("event", name, of).alias(name) for name, of in kinds.items()]))
    read, after = lines.agg(F.count("*"), F.max(F.col("byte_offset") + F.col("size") + 1)).first()
    if not read:
        return 0
    run.write("events", lines.filter("kind = 'event'").select("byte_offset", *kinds))
    run.write("rejected", lines.filter("kind = 'rejected'").select("byte_offset", "line"))
    run.write("position", spark.createDataFrame([(after,)], "next long"))
    run.commit()
    return read


def followed_events(spark: SparkSession, out: str) -> DataFrame:
    """All events read so far, by the position of their line in the file."""
    return RunStore(spark, out).read("events", EVENTS).drop("run")


def followed_report(spark: SparkSession, out: str, tail: int = 10) -> DataFrame:
    """One row: the number of events, their mean text length and the last ones in file order."""
    events = followed_events(spark, out)
    last = events.orderBy(F.desc("byte_offset")).limit(tail).agg(F.sort_array(F.collect_list(F.struct(
        "byte_offset", "request_id", "timestamp", "text")))).scalar()
    return events.agg(F.count("*").alias("total_requests"), F.sum("length").alias("s"), F.count("length").alias("n")).select(
        "total_requests", F.coalesce(round_mean("s", "n"), F.lit(0.0)).alias("avg_text_length"), last.alias("last_events"))
