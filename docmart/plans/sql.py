"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside the job modules computes the job's result over
the tables registered as views under their own names. Tests run the SQL in
DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
