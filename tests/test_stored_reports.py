"""Reports from stored summaries against full scans and exact quantiles."""

import math
from collections import defaultdict

from tests import plain as P
from voxlake.operators import dashboard as D
from voxlake.plans import stored_reports
from voxlake.sources.event_files import events


def test_daily_totals_equal_a_full_scan(spark, root):
    got = {r["day"]: r for r in P.rows(stored_reports.refresh_dashboard_totals(spark, root))}
    files = events(spark.read.parquet(f"{root}/event_files.parquet"), stored_reports.DASHBOARD_FIELDS)
    days = [r.day for r in files.select(D.event_day().alias("day")).distinct().collect()]
    assert set(got) == set(days)
    for day in days[:2] + [None] * (None in days):
        want = P.rows(D.dashboard_report(files.filter(D.event_day().eqNullSafe(day))))[0]
        assert {k: got[day][k] for k in want if k in got[day]} == {k: v for k, v in want.items() if k in got[day]}
    assert max(r["runs"] for r in got.values()) > 1


def test_quantiles_of_periods(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/sf0.01/event_files.parquet")
    times = defaultdict(list)
    for _, e in P.events(P.rows(files)):
        at, took = P.num(e.get("timestamp")), P.num(e.get("processing_time"))
        if at is not None and took is not None:
            times["month"].append(took)
    rows = [r for r in P.rows(stored_reports.latency_by_period(spark, f"{data_dir}/sf0.01")) if r["period"] == "month"]
    exact = sorted(times["month"])
    assert sum(r["events"] for r in rows) == len(exact)
    biggest = max(rows, key=lambda r: r["events"])
    if len(rows) == 1:
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            low, high = (exact[min(len(exact), max(1, math.ceil(x * len(exact)))) - 1] for x in (q - 0.01, min(1, q + 0.01)))
            assert low <= biggest[name] <= high
    out = str(tmp_path)
    for lot in (files.limit(2000), files, files):
        stored_reports.add_latencies(spark, lot, out)
    minutes = stored_reports.latencies(spark, out)
    assert minutes.count() == minutes.select("minute").distinct().count()
    assert minutes.groupBy().sum("events").first()[0] == len(exact)
