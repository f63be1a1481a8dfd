"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` computes one query over the input tables registered as
views under their own names, for the default run date. ``{other}`` inside a
file inlines another file (``_name.sql`` files are such shared parts), so shared definitions are written once. Tests run
these against the same tables and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"\{(_?[a-z0-9_]+)\}")


def names() -> list[str]:
    """Queries with reference SQL; files starting with '_' hold shared parts only."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The SQL of ``name`` with every ``{other}`` reference inlined."""
    text = (_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: load(m.group(1)), body)
