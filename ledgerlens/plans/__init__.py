"""The jobs, as functions from DataFrames to DataFrames.

Reference SQL (``*.sql`` beside the modules) states what several jobs return, in
DuckDB's dialect over the stored tables; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text of one job (``<name>.sql`` in this folder)."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
