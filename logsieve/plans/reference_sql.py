"""Reference SQL (DuckDB dialect) for report queries whose result plain SQL states.

Each query's SQL is its own file beside this module, named for the query; the
tables are views under their own names. The tests run the SQL in DuckDB and
compare it with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
