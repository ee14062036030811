"""DuckDB SQL stating what some jobs return, one ``NAME.sql`` file per job.

The files are the tests' second opinion: each runs over the input tables
registered as views under their own names and must give the job's rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this folder."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return out
