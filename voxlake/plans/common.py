"""Shared setup for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxlake.sources.event_files import events
from voxlake.sources.tables import read_table


def utc(spark: SparkSession) -> SparkSession:
    """Prepare the session: its clock is UTC, and of repeated keys in a JSON object the last one counts."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def event_table(spark: SparkSession, root: str, fields=None, **kw) -> DataFrame:
    """Typed events of the ``event_files`` table with only the ``fields`` a job needs."""
    utc(spark)
    return events(read_table(spark, root, "event_files"), fields, **kw)
