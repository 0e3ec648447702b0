"""Results of whole jobs against plain Python, on the tables."""

import hashlib
import re

import pytest

from voxlake.llm import jobs

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if n % 2 else d for n, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_personal_data_of_every_document(spark, data_dir, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
    rows = jobs.personal_spans(spark, f"{data_dir}/{folder}").collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, texts[row.doc_id]) if holds(kind, m.group())]
                 for kind, pattern in KINDS.items()}
        assert [row[f"n_{kind}"] for kind in KINDS] == [len(s) for s in spans.values()]
        strict = [s for kind in spans.values() for s in kind]
        assert row.base_sha256 == hashlib.sha256(",".join(strict).encode()).hexdigest()
        assert set(strict) <= set(row.spans.split(",")) or not strict
