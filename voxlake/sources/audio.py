"""Stored audio read straight from a folder, in the layout of the ``audio_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxlake.session import path_exists

AUDIO_SCHEMA = "file_name string, size_bytes long, head binary, modified_at timestamp"
HEAD_BYTES = 24


def read_audio_folder(spark: SparkSession, path: str, with_content: bool = False,
                      glob: str | None = None) -> DataFrame:
    """Audio files under ``path`` as (file_name, size_bytes, head, modified_at[, content]).

    Uses Spark's binary file source. Without ``with_content`` only the first
    bytes are kept, which is all the inventory needs; the scan still reads the
    files, so pass ``glob`` (for example ``*.mp3``) to skip unrelated ones. A
    missing folder gives no rows.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], AUDIO_SCHEMA)
    r = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    raw = r.load(path)
    cols = [F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.substring("content", 1, HEAD_BYTES).alias("head"),
            F.col("modificationTime").alias("modified_at")]
    if with_content:
        cols.append(F.col("content"))
    return raw.select(*cols)
