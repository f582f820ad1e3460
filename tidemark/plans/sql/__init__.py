"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<name>.sql`` file is one query over the source tables registered as views
under their own names.  ``{other}`` in a file is replaced by the text of
``other.sql``, so shared pieces (the validated tables, the star) are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{(_?[a-z][a-z0-9_]*)\}")


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` with its includes expanded."""
    return expand_sql((_HERE / f"{name}.sql").read_text())


def expand_sql(text: str) -> str:
    """Drop comment lines and replace each ``{name}`` with the text of ``name.sql``."""
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
