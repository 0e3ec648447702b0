"""Reading the service's tables from a data root holding ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxlake.sources.event_files import read_event_files

TABLES = ("speech_requests", "synth_results", "event_files", "event_log",
          "audio_files", "downloads", "system_voices")

# Tables whose jobs parse JSON right after the scan: their scans are spread
# over all cores when the files offer too few splits. Request bodies are parsed
# only after the per-key aggregation, whose shuffle already spreads them.
TEXT_TABLES = ("event_files", "event_log")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits than cores.

    A large table already has at least one split per core and is returned as
    it is (no shuffle); a small table stored as one row group would otherwise
    put all of its parsing on a single task.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the plan as it is
        return df
    return df.repartition(target) if splits < target else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the data root; Spark prunes columns and pushes filters into the scan.

    Event files can also lie in their own folders, ``event_files/<pod's folder>/<file>``; without any there are no rows.
    """
    df = read_event_files(spark, root) if name == "event_files" else spark.read.parquet(table_path(root, name))
    return spread(df) if name in TEXT_TABLES else df
