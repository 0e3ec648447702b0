"""Forecasts of hourly requests from made-up traffic and from the tables."""

import datetime as dt

import pytest

from tests import plain as P
from voxlake.operators import forecast as F
from voxlake.plans import request_reports as R

START = dt.datetime(2026, 1, 5)
HOUR = dt.timedelta(hours=1)


def hourly(spark, days, count):
    """Traffic of ``count(day, hour)`` requests in every hour, and one request on the unfinished day after."""
    rows = [(START + k * HOUR, count(*divmod(k, 24))) for k in range(24 * days)] + [(START + 24 * days * HOUR, 1)]
    return spark.createDataFrame([r for r in rows if r[1]], "hour timestamp, requests long")


def forecasts(df):
    return {r["hour"].replace(tzinfo=None): r["forecast"] for r in P.rows(df)}


def test_quiet_weekends_are_learnt(spark):
    got = F.tested_forecast(hourly(spark, 35, lambda d, h: 0 if d % 7 > 4 else 10 * h))
    assert got.count() == 336 and got.filter("requests is null").count() == 168
    for hour, value in forecasts(got).items():
        day = (hour - START).days
        assert value == pytest.approx(0 if day % 7 > 4 else 10 * hour.hour, abs=1e-6)


def test_level_follows_the_last_week(spark):
    got = forecasts(F.tested_forecast(hourly(spark, 35, lambda d, h: 100 * 2 ** (d // 7))))
    assert got[START + 35 * 24 * HOUR] == pytest.approx(1600) and got[START + 28 * 24 * HOUR] == pytest.approx(800)


def test_later_rows_do_not_change_the_test(spark):
    calm, busy = (forecasts(F.tested_forecast(hourly(spark, 30, lambda d, h: 999 if d >= 23 and more else d + h)))
                  for more in (False, True))
    test = [START + (23 * 24 + k) * HOUR for k in range(168)]
    assert [calm[h] for h in test] == [busy[h] for h in test]
    assert calm[START + 30 * 24 * HOUR] != busy[START + 30 * 24 * HOUR]


@pytest.mark.parametrize("days", [0, 1, 5, 8])
def test_short_histories(spark, days):
    got = P.rows(F.tested_forecast(hourly(spark, days, lambda d, h: 6)))
    assert len(got) == 336 and all(r["forecast"] >= 0 for r in got)
    if days:
        assert all(r["forecast"] == pytest.approx(6) for r in got if r["requests"] is None)


def test_no_traffic(spark):
    assert F.tested_forecast(spark.createDataFrame([], "hour timestamp, requests long")).count() == 0


def test_better_than_repeating_a_week(spark, root):
    requests = spark.read.parquet(f"{root}/speech_requests.parquet")
    got = R.forecast_request_volume(spark, root)
    error = F.forecast_error(got, F.hourly_requests(requests)).first()
    assert error.forecast <= error.repeating
    counted = {r["hour"]: r["requests"] for r in P.rows(F.hourly_requests(requests))}
    assert all(r["requests"] in (None, counted.get(r["hour"], 0)) for r in P.rows(got))
