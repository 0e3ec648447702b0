"""Running a speech synthesizer over a table of requests as one distributed job.

The synthesizer is supplied by the caller (a speech service client, a local
engine). ``make_synthesizer`` is called once per task, so clients, models and
connections are built per partition, not per row. Each row is timed, and an
exception becomes an error row instead of failing the job. Output ids are
derived from the request key, so a retried task produces the same rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.functions.formats import emotion_suffix
from voxlake.functions.rows import keep_rows
from voxlake.operators.requests import asset_stem, first_deliveries, parse_requests
from voxlake.session import path_exists

SYNTH_INPUT = ["request_key", "spoken_text", "voice", "language", "emotion", "speed", "pitch", "volume"]
ROWS_PER_BATCH = 32  # audio rows are large; keep Arrow batches small

Synthesizer = Callable[..., bytes]


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that pass validation, with the text decorated for their emotion."""
    p = keep_rows(parse_requests(first_deliveries(requests)), F.col("validation").isNull())
    return p.select("request_key", F.concat("text", emotion_suffix(F.col("emotion"))).alias("spoken_text"),
                    "voice", "language", "emotion", "speed", "pitch", "volume")


def _run_partition(make_synthesizer: Callable[[], Synthesizer], extension: str,
                   batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    synth = make_synthesizer()
    out: list[dict] = []
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            start = pd.Timestamp.now(tz="UTC").floor("us")
            t0 = time.perf_counter()
            audio, error = None, None
            try:
                audio = synth(text=row.spoken_text, voice=row.voice, language=row.language,
                              emotion=row.emotion, speed=row.speed, pitch=row.pitch,
                              volume=row.volume)
                if audio is not None and not isinstance(audio, (bytes, bytearray)):
                    raise TypeError("a synthesizer must return bytes")
            except Exception as exc:  # one failing row becomes an error row
                audio, error = None, f"{type(exc).__name__}: {exc}"
            elapsed = time.perf_counter() - t0
            out.append({"request_key": row.request_key, "audio": None if audio is None else bytes(audio),
                        "size_bytes": None if audio is None else len(audio),
                        "started_at": start,
                        "finished_at": None if error else (start + pd.Timedelta(seconds=elapsed)).floor("us"),
                        "elapsed_seconds": elapsed, "error": error, "extension": extension})
            if len(out) >= ROWS_PER_BATCH:
                yield pd.DataFrame(out)
                out = []
    if out:
        yield pd.DataFrame(out)


def synthesize_batch(requests: DataFrame, make_synthesizer: Callable[[], Synthesizer],
                     extension: str = "mp3", partitions: int | None = None) -> DataFrame:
    """Synthesize every row of ``requests`` (columns of ``valid_requests``).

    Synthesis costs far more per row than anything around it, so the rows are
    first spread over ``partitions`` tasks (default: the larger of the cluster's
    parallelism and the shuffle partition count); an explicit count also keeps
    adaptive execution from merging the small input into one task.

    Returns one row per request: the asset name, the audio bytes and size (NULL
    on error), start and finish times, elapsed seconds and the error text.
    """
    spark = requests.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        try:
            partitions = max(partitions, spark.sparkContext.defaultParallelism)
        except Exception:  # sessions without a SparkContext (Spark Connect)
            pass
    schema = ("request_key long, audio binary, size_bytes long, started_at timestamp, "
              "finished_at timestamp, elapsed_seconds double, error string, extension string")
    raw = requests.select(*SYNTH_INPUT).repartition(partitions, "request_key").mapInPandas(
        lambda it: _run_partition(make_synthesizer, extension, it), schema)
    return raw.select("request_key",
                      F.concat(asset_stem(F.col("request_key")), F.lit("."), F.col("extension"))
                      .alias("asset_name"),
                      "audio", "size_bytes", "started_at", "finished_at", "elapsed_seconds", "error")


STORE_SCHEMA = "request_key long, asset_name string, size_bytes long, content binary, shard int"


def store_audio_assets(clips: DataFrame, out: str, min_bytes: int = 100, shards: int = 256) -> DataFrame:
    """Add each produced clip to the store at ``out``, once per request.

    Clips at or below ``min_bytes`` fail the size gate and are not stored. The
    request key identifies a clip, since asset names are short hashes that two
    requests can share. Clips stored earlier stay, so a rerun adds nothing. The
    store is partitioned by ``shard``, a hash of the asset name, so a look-up by
    name reads one partition. Returns the names and sizes of the whole store.
    """
    spark = clips.sparkSession
    ok = clips.filter(F.col("audio").isNotNull() & (F.length("audio") > min_bytes))
    assets = ok.select("request_key", "asset_name", F.length("audio").cast("long").alias("size_bytes"),
                       F.col("audio").alias("content"), asset_shard("asset_name", shards).alias("shard"))
    if path_exists(spark, out):
        stored = spark.read.schema(STORE_SCHEMA).parquet(out)
        assets = assets.join(stored.select("request_key"), "request_key", "left_anti")
    assets.repartition("shard").write.mode("append").partitionBy("shard").parquet(out)
    return spark.read.schema(STORE_SCHEMA).parquet(out).select("asset_name", "size_bytes")


def asset_shard(name, shards: int = 256):
    """The store partition that holds an asset name."""
    return F.pmod(F.xxhash64(name), F.lit(shards)).cast("int")
