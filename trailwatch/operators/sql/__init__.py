"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is a query body over the stored tables, registered as
views under their table names.  ``clean`` is the clean access log, defined once
in ``clean_log.sql`` and prepended by :func:`load`.  The test suite runs these
in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name not in ("clean_log.sql", "entity_frame.sql"))


def load(name: str) -> str:
    body = _read(name)
    prefix = _read("clean_log")
    if "entity_feats" in body:
        prefix = prefix.rstrip() + ",\n" + _read("entity_frame")
    return prefix.rstrip() + "\n" + body
