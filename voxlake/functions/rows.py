"""Row selection that keeps expensive expressions where they were computed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, without a pushed-down filter.

    The optimizer pushes an ordinary filter below the projections that compute
    its inputs and copies their expressions into it, so a column derived from
    a parsed JSON body would be parsed twice. Selecting through ``inline`` of a
    zero-or-one element array evaluates the condition on the projected row.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(F.coalesce(condition, F.lit(False)), F.array(row))))
