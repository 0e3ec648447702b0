"""Live outcomes against the same rules applied to all rows at once, however the streams are cut."""

import datetime as dt

import pytest

from tests import plain as P
from voxlake.operators import requests as RQ
from voxlake.plans import streams
from voxlake.streaming import live_outcomes as L


def expected(spark, requests, results, wait=120):
    reports = {}
    for r in P.rows(results):
        if r["finished_at"] is not None:
            reports.setdefault(r["request_key"], []).append(r)
    want = {}
    for r in P.rows(RQ.parse_requests(RQ.first_deliveries(requests))):
        until = r["received_at"] + dt.timedelta(seconds=wait)
        used = max((a for a in reports.get(r["request_key"], []) if r["received_at"] <= a["finished_at"] <= until),
                   key=lambda a: a["attempt"], default=None)
        if r["validation"] or used is None:
            want[r["request_key"]] = r["validation"] or "no_answer", None
        else:
            reason = "synthesis_failed" if used["error"] is not None else "ok" if (used["audio_bytes"] or 0) > 100 else "no_audio"
            want[r["request_key"]] = reason, used["finished_at"]
    return want


@pytest.fixture(scope="module")
def tables_(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("speech_requests", "synth_results")]


def test_whole_tables(spark, data_dir, tables_):
    rows = P.rows(streams.live_request_outcomes(spark, f"{data_dir}/sf0.001"))
    assert {r["request_key"]: (r["reason"], r["answered_at"]) for r in rows} == expected(spark, *tables_)
    assert len(rows) == len({r["request_key"] for r in rows})


@pytest.mark.parametrize("lead", [-1, 1])
def test_lots_and_their_order_do_not_matter(spark, tables_, tmp_path, lead):
    requests, results = tables_
    out, cuts = str(tmp_path / "out"), ["2000-01-01", "2026-03-10", "2026-03-20", "2100-01-01"]
    asked = [requests.filter(f"received_at >= '{a}' and received_at < '{b}'") for a, b in zip(cuts, cuts[1:])]
    told = [results.filter(f"finished_at >= '{a}' and finished_at < '{b}'") for a, b in zip(cuts, cuts[1:])]
    nothing = requests.limit(0), results.limit(0)
    steps = [(asked[0], told[0]), (asked[1], nothing[1]), (nothing[0], told[1]), (asked[2], told[2])]
    if lead < 0:
        steps[1:3] = [(nothing[0], told[1]), (asked[1], nothing[1])]
    sizes = []
    for number, step in enumerate(steps):
        for _ in range(2 if number == 1 else 1):  # a repeated micro-batch changes nothing
            L.decide(spark, *step, out, number)
        sizes.append(L.published(spark, out).count())
    L.close(spark, out)
    rows = P.rows(L.published(spark, out))
    assert 0 < sizes[0] < sizes[2] < sizes[3] <= len(rows)
    assert len(rows) == len({r["request_key"] for r in rows})
    assert {r["request_key"]: (r["reason"], r["answered_at"]) for r in rows} == expected(spark, requests, results)
