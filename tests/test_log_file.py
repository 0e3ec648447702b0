"""Following a growing log file, against its lines in plain Python."""

import json

from pyspark.sql import functions as F

from voxlake.plans import log_file as L


def test_lines_of_any_part_size(spark, tmp_path):
    path = tmp_path / "log"
    data = "\n".join(["é" * 40, "", "short", "x" * 200, "", "last é"]).encode() + b"\r\n\nunfinished"
    path.write_bytes(data)
    want, at = [], 0
    for line in data.split(b"\n")[:-1]:
        want.append((at, line.decode()))
        at += len(line) + 1
    for part in (1, 7, 64, 1 << 20):
        for start in (0, want[3][0]):
            got = sorted((r.byte_offset, r.line) for r in L.lines_from(spark, str(path), start, part).collect())
            assert got == [w for w in want if w[0] >= start]


def test_a_log_is_read_by_several_tasks(spark, tmp_path):
    # Made-up lines for the test.
    (tmp_path / "log").write_bytes((b"x" * 999 + b"\n") * 25_000)
    lines = L.lines_from(spark, str(tmp_path / "log"), 0)
    assert lines.count() == 25_000 and lines.select(F.spark_partition_id()).distinct().count() == 3


def test_each_event_is_loaded_once(spark, tmp_path):
    # Made-up log lines for the test.
    events = [{"request_id": f"r{n}", "timestamp": 1772359200.5 + n, "text": "héllo", "length": n} for n in range(30)]
    lines = [json.dumps(e, ensure_ascii=False) for e in events]
    data = ("\n".join([*lines[:12], "", "　", "[1]", "{broken", *lines[12:], lines[-1]]) + "\n").encode()
    path, out = tmp_path / "log", str(tmp_path / "out")
    inside = data.index("é".encode()) + 1
    for end in (0, inside, len(data) // 2, len(data) - 1, len(data), len(data)):
        path.write_bytes(data[:end])
        L.follow_log(spark, f"file:{path}", out)
        report = L.followed_report(spark, out).first()
        done = [json.loads(x) for x in data[:end].decode(errors="ignore").split("\n")[:-1] if x.startswith('{"')]
        assert report.total_requests == len(done)
        assert [r.request_id for r in report.last_events] == [e["request_id"] for e in done[-10:]]
    got = {r.byte_offset: r.request_id for r in L.followed_events(spark, out).collect()}
    assert {at: json.loads(data[at:data.index(b"\n", at)])["request_id"] for at in got} == got and len(got) == 31
    rejected = L.RunStore(spark, out).read("rejected", L.REJECTED)
    assert sorted(r.line for r in rejected.collect()) == ["[1]", "{broken"]
