"""Plain-SQL statements of what each job returns, for checking the Spark jobs.

Each ``<name>.sql`` file beside this module ends a query over the common
table expressions of ``normalized_model.sql``, which build the model from the
raw feeds registered as views under their own names. A first line
``-- uses: <part>`` adds the expressions of ``<part>.sql`` after the model,
and ``{{name}}`` stands for the final query of ``name.sql`` as a subquery.
They are written for an embedded analytical SQL engine and serve as test
oracles, not as part of any job.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PREFIX = "normalized_model.sql"
_PARTS = {"integrity_checks"}


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _PREFIX and p.stem not in _PARTS)


def _body(name: str) -> tuple[list[str], str]:
    text = (_HERE / f"{name}.sql").read_text().strip()
    uses: list[str] = []
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
        text = rest.strip()
    return uses, text


def reference_sql(name: str) -> str:
    """The complete reference statement of job ``name``."""
    uses, body = _body(name)
    body = re.sub(r"\{\{(\w+)\}\}", lambda m: _body(m.group(1))[1], body)
    parts = [(_HERE / _PREFIX).read_text().rstrip()]
    parts += [(_HERE / f"{u}.sql").read_text().strip() for u in uses]
    return "\n".join(parts + [body]) + "\n"
