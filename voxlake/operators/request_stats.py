"""Traffic, failure and retry statistics over requests and speech-service attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions import json as J
from voxlake.functions import text as X
from voxlake.functions.rows import keep_rows
from voxlake.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, minute_start, utc_day
from voxlake.operators.requests import (VALIDATION_FAILURES, first_deliveries, outcomes,
                                        parse_requests)

ATTEMPT_KEY = ["request_key", "attempt"]


def distinct_attempts(results: DataFrame) -> DataFrame:
    """Attempts with reported copies collapsed; copies are identical by (request_key, attempt)."""
    return results.dropDuplicates(ATTEMPT_KEY)


def failure_reasons_daily(requests: DataFrame, results: DataFrame) -> DataFrame:
    o = outcomes(requests, results).select(utc_day("received_at").alias("day"), "reason")
    counts = o.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("requests"))
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("requests") / day_total)


def requests_without_result(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Valid requests the speech service never reported on."""
    parsed = keep_rows(parse_requests(first_deliveries(requests)), F.col("validation").isNull())
    reported = results.select("request_key").distinct()
    return (parsed.join(reported, "request_key", "left_anti")
            .select("request_key", "received_at", "deliveries",
                    X.code_points("text").alias("text_chars")))


def wasted_synthesis(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Attempts spent on unknown requests or requests that failed validation."""
    a = distinct_attempts(results)
    dur = F.unix_micros("finished_at") - F.unix_micros("started_at")
    spent = a.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        (F.coalesce(F.sum(dur), F.lit(0)) / F.lit(1e6)).alias("seconds"),
        F.coalesce(F.sum("audio_bytes"), F.lit(0)).cast("long").alias("audio_bytes"))
    verdict = (parse_requests(first_deliveries(requests))
               .select("request_key", F.lit(True).alias("known"), "validation"))
    j = spent.join(verdict, "request_key", "left")
    cause = (F.when(F.col("known").isNull(), F.lit("unknown_request"))
             .when(F.col("validation").isin(*VALIDATION_FAILURES), F.col("validation")))
    return (j.withColumn("cause", cause).filter(F.col("cause").isNotNull())
            .select("request_key", "cause", "attempts", "seconds", "audio_bytes"))


def synthesis_error_summary(results: DataFrame) -> DataFrame:
    """Failed attempts by error text, with the requests hit and how many later succeeded."""
    a = distinct_attempts(results)
    ok_attempt = F.when(F.col("error").isNull() & F.col("finished_at").isNotNull(), F.col("attempt"))
    best_ok = a.groupBy("request_key").agg(F.max(ok_attempt).alias("best_ok"))
    failed = a.filter(F.col("error").isNotNull()).join(best_ok, "request_key", "left")
    recovered = F.when(F.col("best_ok") > F.col("attempt"), F.col("request_key"))
    return failed.groupBy("error").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("request_key").alias("requests"),
        F.count_distinct(recovered).alias("recovered"),
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"))


def request_retry_summary(requests: DataFrame, results: DataFrame) -> DataFrame:
    deliveries = requests.groupBy("request_key").agg(F.count(F.lit(1)).alias("deliveries"))
    attempts = results.groupBy("request_key").agg(F.count_distinct("attempt").alias("attempts"))
    j = deliveries.join(attempts, "request_key", "left")
    return (j.select("deliveries", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
            .groupBy("deliveries", "attempts").agg(F.count(F.lit(1)).alias("keys")))


def top_clients(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest client addresses (a top-k, not a full sort)."""
    g = (requests.filter(F.col("client_ip").isNotNull()).groupBy("client_ip")
         .agg(F.count(F.lit(1)).alias("requests"),
              F.count_distinct("request_key").alias("distinct_keys"),
              F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")))
    order = [F.desc("requests"), F.asc("client_ip")]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "client_ip", "requests", "distinct_keys", "first_seen", "last_seen")


def request_volume_by_minute(requests: DataFrame) -> DataFrame:
    return (requests.withColumn("window_start", minute_start("received_at"))
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("request_key").alias("distinct_keys"),
                 F.max(F.length("payload")).alias("max_payload_chars")))


def synthesis_time_by_length(requests: DataFrame, results: DataFrame, width: int = 50) -> DataFrame:
    o = outcomes(requests, results).filter(F.col("reason") == "ok")
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    # Durations are whole microseconds, so the sum is exact and the mean is
    # the same whatever the row order.
    return (o.select((F.length("text") / F.lit(width)).cast("int").alias("length_bucket"),
                     micros.alias("us"))
            .groupBy("length_bucket")
            .agg(F.count(F.lit(1)).alias("requests"),
                 (F.sum("us").cast("double") / F.count("us") / F.lit(1e6)).alias("avg_seconds"),
                 (F.max("us") / F.lit(1e6)).alias("max_seconds")))


def payload_field_usage(requests: DataFrame) -> DataFrame:
    """Top-level fields and JSON types clients send, over every delivery."""
    v = J.single_json("payload")
    p = requests.select("received_at", v.alias("_v"))
    kinds = F.transform(F.map_entries(J.object_fields("_v")),
                        lambda e: F.struct(e["key"].alias("field"),
                                           F.schema_of_variant(e["value"]).alias("kind")))
    entries = F.when(J.is_object("_v"),
                     F.transform(kinds, lambda e: F.struct(e["field"].alias("field"),
                                                           J.type_name(e["kind"]).alias("json_type"))))
    not_obj = F.array(F.struct(F.lit("").alias("field"), F.lit("not_object").alias("json_type")))
    rows = p.select("received_at", F.inline(F.coalesce(entries, not_obj)))
    return rows.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))


def approx_distinct_clients_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Deliveries per day and a HyperLogLog estimate of distinct client addresses."""
    return (requests.groupBy(utc_day("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.approx_count_distinct("client_ip", rsd).cast("double").alias("distinct_clients")))


def hourly_error_rate(results: DataFrame) -> DataFrame:
    """Per UTC hour of attempt start: attempts, failures, unfinished attempts and failure share.

    A failure is an attempt with an error text; reported copies count once.
    """
    from voxlake.functions.time import hour_start
    a = distinct_attempts(results)
    return (a.groupBy(hour_start("started_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed_attempts"),
                 F.count(F.when(F.col("finished_at").isNull(), 1)).alias("unfinished_attempts"),
                 F.count_distinct("request_key").alias("requests"))
            .withColumn("failure_share", F.col("failed_attempts") / F.col("attempts")))


def synthesis_concurrency(results: DataFrame) -> DataFrame:
    """Per UTC hour: the most attempts running at once, when that was first so, starts and busy time.

    An attempt runs from its start up to, but not including, its end, and counts
    in every hour it touches. Unfinished attempts and those that end no later
    than they start are left out. Running totals are taken per second first, so
    no window holds more than the instants of one second or the seconds of one hour.
    """
    def floored(at, micros):
        return at - F.pmod(at, F.lit(micros))

    runs = distinct_attempts(results).filter("finished_at > started_at").select(
        F.unix_micros("started_at").alias("start"), F.unix_micros("finished_at").alias("end"))
    pieces = runs.select("start", "end", F.explode(F.sequence(
        floored(F.col("start"), MICROS_PER_HOUR), floored(F.col("end") - 1, MICROS_PER_HOUR),
        F.lit(MICROS_PER_HOUR))).alias("hour")).select(
        "hour", F.greatest("start", "hour").alias("begin"), (F.col("start") >= F.col("hour")).cast("long").alias("started"),
        F.least("end", F.col("hour") + MICROS_PER_HOUR).alias("end"))
    none = F.lit(0).cast("long")
    changes = pieces.select("hour", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.col("started"),
                 (F.col("end") - F.col("begin")).alias("busy")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), none.alias("started"), none.alias("busy")))))
    instants = changes.groupBy("hour", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"), F.sum("busy").alias("busy")).withColumn(
        "second", floored(F.col("at"), MICROS_PER_SECOND))
    earlier = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = instants.groupBy("hour", "second").agg(F.sum("change").alias("change")).select(
        "hour", "second", F.coalesce(F.sum("change").over(earlier), none).alias("before"))
    so_far = Window.partitionBy("hour", "second").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.join(seconds, ["hour", "second"]).withColumn(
        "running", F.col("before") + F.sum("change").over(so_far))
    return running.groupBy("hour").agg(
        F.max(F.struct("running", (-F.col("at")).alias("sooner"))).alias("peak"),
        F.sum("started").alias("started"), F.sum("busy").alias("busy")).select(
        F.timestamp_micros("hour").alias("hour"), F.col("peak.running").alias("peak_running"),
        F.timestamp_micros(-F.col("peak.sooner")).alias("peak_at"), "started",
        (F.col("busy") / MICROS_PER_SECOND).alias("busy_seconds"))
