"""Forecasting requests per hour from the traffic of earlier weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxlake.functions.time import hour_start

WEEK_HOURS = 7 * 24
#: Whole days before a forecast that it learns from.
HISTORY_DAYS = 28


def hourly_requests(requests: DataFrame) -> DataFrame:
    """``hour`` (UTC) and ``requests``, the deliveries in it; hours without any have no row."""
    return requests.groupBy(hour_start("received_at").alias("hour")).agg(F.count("*").alias("requests"))


def _every_hour(hourly: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """``hour``, ``at`` (hours since ``start``) and ``requests``, with 0 where ``hourly`` has no row."""
    first = F.unix_seconds(F.lit(start))
    grid = hourly.sparkSession.range(hours).select(
        F.timestamp_seconds(first + F.col("id") * 3600).alias("hour"), F.col("id").alias("at"))
    return grid.join(hourly, "hour", "left").select("hour", "at", F.coalesce("requests", F.lit(0)).alias("requests"))


def week_ahead(hourly: DataFrame, start: dt.datetime, first: dt.datetime) -> DataFrame:
    """``hour`` and ``forecast`` for the seven days from ``start``, a midnight in UTC, from the rows before it.

    The forecast of an hour lies between the mean of that hour on all days and its
    mean on that weekday only. The more weekdays differ beyond chance, the nearer it
    is to the latter. It is then scaled to the level of the last seven days.
    ``first`` is the midnight from which there is traffic; without any day between
    it and ``start``, the forecast is 0.
    """
    days = min(HISTORY_DAYS, (start - first).days)
    ahead = _every_hour(hourly.limit(0), start, WEEK_HOURS).select("hour", F.col("at").alias("slot"))
    if days <= 0:
        return ahead.select("hour", F.lit(0.0).alias("forecast"))
    begin = start - dt.timedelta(days=days)
    past = _every_hour(hourly, begin, 24 * days).withColumn("slot", F.pmod(F.col("at") - 24 * days, F.lit(WEEK_HOURS)))
    same_hour = Window.partitionBy(F.col("slot") % 24)
    slots = past.groupBy("slot").agg(
        F.count("*").alias("n"), F.avg("requests").alias("own"), (F.var_pop("requests") * F.count("*")).alias("spread"),
        F.sum(F.when(F.col("at") >= 24 * days - WEEK_HOURS, F.col("requests"))).alias("latest")).withColumn(
        "usual", F.sum(F.col("own") * F.col("n")).over(same_hour) / F.sum("n").over(same_hour))
    s = slots.agg(F.sum("n").alias("n"), F.count("*").alias("slots"), F.sum("spread").alias("spread"),
                  F.sum(F.col("own") * F.col("n")).alias("total"), F.sum("latest").alias("latest"),
                  F.avg((F.col("own") - F.col("usual")) ** 2).alias("apart"), F.avg(1 / F.col("n")).alias("share")).first()
    # With one week or less nothing shows how much an hour varies by chance; counts then vary by their mean.
    chance = s.spread / (s.n - s.slots) if s.n > s.slots else s.total / s.n
    weekdays = max(0.0, s.apart * 7 / 6 - chance * s.share)
    level = s.latest / WEEK_HOURS / (s.total / s.n) if days >= 7 and s.total else 1.0
    trust = F.lit(weekdays) / (F.lit(weekdays) + F.lit(chance) / F.col("n")) if weekdays else F.lit(0.0)
    known = slots.select("slot", (level * (F.col("usual") + trust * (F.col("own") - F.col("usual")))).alias("known"))
    hours = slots.groupBy((F.col("slot") % 24).alias("of_day")).agg((level * F.first("usual")).alias("usual"))
    return ahead.join(known, "slot", "left").join(hours, F.col("slot") % 24 == F.col("of_day")).select(
        "hour", F.greatest(F.coalesce("known", "usual"), F.lit(0.0)).alias("forecast"))


def tested_forecast(hourly: DataFrame) -> DataFrame:
    """``hour``, ``requests`` and ``forecast`` from seven days before the last day with traffic to seven days after its start.

    That last day counts as unfinished. The days before it test the method: their
    forecasts use only earlier rows. No traffic gives no rows.
    """
    ends = hourly.agg(*[F.unix_seconds(f("hour")).alias(n) for f, n in ((F.min, "first"), (F.max, "last"))]).first()
    if ends["last"] is None:
        return hourly.select("hour", "requests", F.lit(0.0).alias("forecast"))
    first, today = (dt.datetime.fromtimestamp(t - t % 86400, dt.timezone.utc) for t in (ends["first"], ends["last"]))
    test = today - dt.timedelta(days=7)
    seen = _every_hour(hourly, test, WEEK_HOURS).drop("at").join(week_ahead(hourly, test, first), "hour")
    return seen.unionByName(week_ahead(hourly, today, first).withColumn("requests", F.lit(None).cast("long")))


def forecast_error(forecast: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row: root mean square error over the test hours, ``forecast``'s and that of repeating the week before."""
    before = hourly.select((F.col("hour") + F.expr("interval 168 hours")).alias("hour"), F.col("requests").alias("repeated"))

    def error(column):
        return F.sqrt(F.avg((column - F.col("requests")) ** 2))

    return forecast.filter("requests is not null").join(before, "hour", "left").agg(
        error(F.col("forecast")).alias("forecast"), error(F.coalesce("repeated", F.lit(0))).alias("repeating"))
