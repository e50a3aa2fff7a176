"""Reference SQL for DuckDB over the stored tables, one file per query, named for the query.

Each file states what its query returns, independently of the Spark plan; the tests run both
and compare. Tables are registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ALL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
