"""How processing time depends on text length, per language, and which events are outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxlake.operators.event_stats import with_language

OUTLIER_SIGMAS = 3.0


def latency_model(events: DataFrame) -> DataFrame:
    """Per language, least-squares fit processing_time = intercept + slope * length.

    Spark's covariance and variance aggregates are numerically stable and
    merge partial states, so each language is fitted in one distributed pass.
    """
    e = with_language(events.filter(F.col("length").isNotNull()
                                    & F.col("processing_time").isNotNull()))
    x, y = F.col("length").cast("double"), F.col("processing_time")
    g = e.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"))
    flat = F.col("vx") == 0
    slope = F.when(flat, F.lit(0.0)).otherwise(F.col("cxy") / F.col("vx"))
    r2 = (F.when(F.col("vy") == 0, F.lit(None).cast("double"))
          .when(flat, F.lit(0.0))
          .otherwise(F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))))
    return g.select("language", "n", (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    slope.alias("slope"), r2.alias("r2"))


def latency_outliers(events: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Events more than ``sigmas`` population standard deviations above their language mean.

    Per-language statistics are one small row per language and are joined
    back; adaptive execution broadcasts them once their measured size is small.
    """
    e = with_language(events.filter(F.col("processing_time").isNotNull()))
    stats = e.groupBy("language").agg(F.avg("processing_time").alias("mean"),
                                      F.stddev_pop("processing_time").alias("sd"))
    z = (F.col("processing_time") - F.col("mean")) / F.col("sd")
    return (e.join(stats, "language")
            .filter((F.col("sd") > 0) & (F.col("processing_time") - F.col("mean") > sigmas * F.col("sd")))
            .select("folder", "file_name", "language", "processing_time", z.alias("zscore")))
