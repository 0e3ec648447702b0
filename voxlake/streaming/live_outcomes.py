"""Outcomes of speech requests while requests and the speech service's reports still come in.

Requests arrive in the order of their receipt and reports in the order of their
end. Once both streams have passed the time until which an answer counts, a
request's outcome is certain and is published, once and for all. How the streams
are cut into micro-batches, and which of them runs ahead, makes no difference.

Every micro-batch keeps the undecided requests and the reports that may still
matter in folders of its own, which a repeated micro-batch writes anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from voxlake.operators import requests as RQ
from voxlake.session import path_exists
from voxlake.streaming.sinks import BATCH, batch_path, list_versions
from voxlake.streaming.sources import REQUEST_SCHEMA

REPORTS = "request_key long, attempt int, started_at timestamp, finished_at timestamp, audio_bytes long, error string"
CLOCK = "received timestamp, finished timestamp, passed timestamp"
PUBLISHED = "request_key long, reason string, answered_at timestamp"
MAX_WAIT_SECONDS = 120
#: Numbers above those of micro-batches, for what is published when the streams have ended.
CLOSING = 1_000_000_000
FOREVER = "9999-01-01 00:00:00"


def _stored(spark: SparkSession, path: str, schema: str, number: int | None) -> DataFrame:
    if number is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(path, number))


def published(spark: SparkSession, out: str, but: int | None = None) -> DataFrame:
    """All outcomes published so far, or those of all micro-batches ``but`` one."""
    done = [n for n in list_versions(spark, f"{out}/outcomes", f"{BATCH}=") if n != but]
    if not done:
        return spark.createDataFrame([], PUBLISHED)
    return spark.read.schema(PUBLISHED).parquet(*[batch_path(f"{out}/outcomes", n) for n in done])


def _later(seconds: float):
    return F.col("received_at") + F.make_dt_interval(secs=F.lit(seconds))


def decide(spark: SparkSession, requests: DataFrame, reports: DataFrame, out: str, number: int,
           max_wait: float = MAX_WAIT_SECONDS, ended: bool = False) -> None:
    """Take in new requests and reports as micro-batch ``number``, and publish the outcomes that have become certain."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(batch_path(f"{out}/{name}", number))
        return spark.read.schema(df.schema).parquet(batch_path(f"{out}/{name}", number))

    before = [n for n in list_versions(spark, f"{out}/clock", f"{BATCH}=") if n < min(number, CLOSING)]
    last = before[-1] if before else None
    old = _stored(spark, f"{out}/clock", CLOCK, last).first()
    known = reports.filter("finished_at is not null").select("request_key", "attempt", "started_at", "finished_at", "audio_bytes", "error")
    times = {"received": requests.agg(F.max("received_at")).first()[0], "finished": known.agg(F.max("finished_at")).first()[0]}
    for name in times:
        times[name] = max((t for t in (times[name], old and old[name]) if t is not None), default=None)
    passed = min(times.values()) if None not in times.values() else None
    until = F.lit(FOREVER if ended else passed).cast("timestamp")

    columns = [c.split(" ")[0] for c in REQUEST_SCHEMA.split(", ")]
    waiting = _stored(spark, f"{out}/waiting", REQUEST_SCHEMA, last).unionByName(requests.select(*columns))
    waiting = keep("waiting", RQ.first_deliveries(waiting).join(published(spark, out, number), "request_key", "left_anti").select(*columns))
    # Reports older than every undecided request can't answer any.
    oldest = waiting.agg(F.min("received_at")).first()[0]
    horizon = min((t for t in (oldest, times["received"]) if t is not None), default=None)
    needed = F.lit(True) if horizon is None else F.col("finished_at") >= F.lit(horizon)
    answers = keep("reports", _stored(spark, f"{out}/reports", REPORTS, last).unionByName(known).filter(needed))

    certain = waiting.filter(_later(max_wait) < until).withColumn("deliveries", F.lit(1))
    counting = answers.join(certain.select("request_key", "received_at"), "request_key").filter(
        (F.col("finished_at") >= F.col("received_at")) & (F.col("finished_at") <= _later(max_wait)))
    outcomes = RQ.outcomes_for_first(certain, RQ.latest_attempts(counting))
    valid = F.col("validation").isNull()
    keep("outcomes", outcomes.select(
        "request_key", F.when(valid & F.col("attempt").isNull(), "no_answer").otherwise(F.col("reason")).alias("reason"),
        F.when(valid, F.col("finished_at")).alias("answered_at")))
    keep("clock", spark.createDataFrame([(times["received"], times["finished"], passed)], CLOCK))


def live_outcomes(requests: DataFrame, reports: DataFrame, out: str, checkpoint: str, max_wait: float = MAX_WAIT_SECONDS,
                  trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Publish outcomes from a stream of requests and one of reports; ``published`` reads them."""
    asked, told = (F.struct(*[F.col(c.split(" ")[0]) for c in s.split(", ")]) for s in (REQUEST_SCHEMA, REPORTS))
    both = requests.select(asked.alias("request"), F.lit(None).cast(StructType.fromDDL(REPORTS)).alias("report")).union(
        reports.select(F.lit(None).cast(StructType.fromDDL(REQUEST_SCHEMA)), told))

    def sink(batch: DataFrame, number: int) -> None:
        batch.persist()
        decide(batch.sparkSession, batch.filter("request is not null").select("request.*"),
               batch.filter("report is not null").select("report.*"), out, number, max_wait)
        batch.unpersist()

    w = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(**(trigger or {"processingTime": "10 seconds"}))
    return (w.queryName(name) if name else w).start()


def close(spark: SparkSession, out: str, max_wait: float = MAX_WAIT_SECONDS) -> None:
    """Publish the outcomes of all requests still undecided when both streams have ended."""
    if path_exists(spark, f"{out}/clock"):
        number = max(CLOSING, *list_versions(spark, f"{out}/clock", f"{BATCH}=")) + 1
        decide(spark, spark.createDataFrame([], REQUEST_SCHEMA), spark.createDataFrame([], REPORTS), out, number, max_wait, ended=True)
