"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file computes one query's result over the raw tables,
registered as views under their own names. ``{{other}}`` pulls in another
file as a subquery, so shared steps such as staging are written once.
The test suite runs these files in DuckDB and compares them with the Spark
jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{\s*(\w+)\s*\}\}")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The SQL text of ``name`` with every ``{{include}}`` expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _INCLUDE.sub(lambda m: load_sql(m.group(1)), body)
