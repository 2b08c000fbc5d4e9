"""DuckDB statements that state what each report returns.

They live in ``transitlens/operators/sql`` as one file per report, named
after it, and run over the landed tables registered as views under their
table names.  Files marked ``-- feed rows`` build on the shared CTEs of
``_feed_rows.sql`` (chosen and usable responses, flattened road, line and
bike rows, the scorecard).  The test suite compares the Spark reports with
them; they are a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
_PRELUDE = "_feed_rows.sql"
_MARK = "-- feed rows"


def expand(text: str) -> str:
    """Put the shared feed CTEs in front of a statement marked ``-- feed rows``."""
    if not text.startswith(_MARK):
        return text
    return (SQL_DIR / _PRELUDE).read_text() + "\n" + text[len(_MARK):].lstrip("\n")


def reference_sql() -> dict[str, str]:
    return {path.stem: expand(path.read_text())
            for path in sorted(SQL_DIR.glob("*.sql")) if path.name != _PRELUDE}
