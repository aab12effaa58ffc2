"""DuckDB statements of what several jobs return, used to test them.

Each ``<job>.sql`` file runs over views named as the raw tables
(``shootings``, ``agencies``, ``us_cities``, ``census_segments``,
``unemployment_responses``, ``state_codes``) with the job's default
parameters.  They restate each job's definition independently of the
Spark code.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


RESULT_SQL: dict[str, str] = _load()
