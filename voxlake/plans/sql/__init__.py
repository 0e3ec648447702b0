"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` reads the tables as views named after them and returns the
job's columns; the tests run it and compare with the Spark job. A file named
``_<part>.sql`` holds common table expressions shared by several jobs; a job's
SQL names it as ``{<part>}`` and gets its text in that place.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    parts = {p.stem[1:]: p.read_text().strip() for p in HERE.glob("_*.sql")}
    out = {}
    for p in sorted(HERE.glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        text = p.read_text()
        for name, body in parts.items():
            text = text.replace("{" + name + "}", body)
        out[p.stem] = text
    return out
