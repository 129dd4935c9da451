"""Reference SQL for queries whose result plain SQL can state.

Each file `sql/<query>.sql` computes the named query's result in DuckDB SQL
over the input tables registered as views under their own names. The tests
run each one next to the Spark job and compare the rows, so the SQL states
the expected result independently of the DataFrame code.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every reference SQL file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
