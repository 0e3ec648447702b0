"""Jobs over the older JSON-lines event log (``event_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxlake.operators import event_log as EL
from voxlake.plans.common import utc
from voxlake.sources.tables import read_table


def legacy_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Event count, mean text length and the last ten events in file order."""
    utc(spark)
    return EL.log_report(read_table(spark, root, "event_log"), 10)


def log_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Events appended twice in a row to the log."""
    utc(spark)
    return EL.log_duplicates(read_table(spark, root, "event_log"))
