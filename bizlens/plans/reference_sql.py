"""Reference SQL: what a query returns, stated in plain SQL over the raw tables.

Each ``sql/<query>.sql`` file states one query's result over views named
after the raw collections (business, users, review, tip, photo, checkin).
They are written for DuckDB and serve as independent checks of the Spark
plans: the test suite runs both and compares the rows.  Placeholders such as
``{typed_business}`` expand to other statements in ``sql/``.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _raw(name: str) -> str:
    return resources.files("bizlens.plans.sql").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files("bizlens.plans.sql").iterdir()
        if p.name.endswith(".sql") and not p.name.startswith(("typed_", "_"))
    )


def reference_sql(name: str) -> str:
    """The expanded SQL text for ``name``."""
    text = _raw(name)
    while True:
        m = _PLACEHOLDER.search(text)
        if not m:
            return text
        inner = "\n".join(line for line in _raw(m.group(1)).splitlines() if not line.startswith("--"))
        text = text[: m.start()] + inner + text[m.end():]
